"""Monitoring checks that turn tables, listings and scorecards into findings.

A finding is one row ``(subject, check, value, threshold, status, message)``
with status ``ok``, ``warning`` or ``error``.  The scans and aggregates run
in Spark over full tables; only each check's handful of summary numbers
reaches the driver, where they become findings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.functions.ks import ks_p_value, ks_statistic
from cartlens.session import materialize

FINDING_SCHEMA = T.StructType([
    T.StructField("subject", T.StringType()), T.StructField("check", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("status", T.StringType()), T.StructField("message", T.StringType())])

SEVERITY = {"ok": 0, "warning": 1, "error": 2}


@dataclass
class Finding:
    subject: str
    check: str
    value: float | None
    threshold: float | None
    status: str
    message: str

    def row(self):
        return (self.subject, self.check, None if self.value is None else float(self.value),
                None if self.threshold is None else float(self.threshold), self.status, self.message)


def findings_frame(spark: SparkSession, findings: list[Finding]) -> DataFrame:
    return spark.createDataFrame([f.row() for f in findings], FINDING_SCHEMA)


def worst(statuses) -> str:
    statuses = list(statuses)
    return max(statuses, key=lambda s: SEVERITY[s]) if statuses else "ok"


# ---------------------------------------------------------------- data quality

@dataclass
class TableProfile:
    """One full scan of a table: rows, null count per column, range counters."""
    name: str
    rows: int
    nulls: dict[str, int]
    missing: list[str]
    ranges: dict[str, int]


RANGE_CHECKS = {
    "basket_orders": {
        "hour_range": ("order_hour_of_day", lambda c: ~c.between(0, 23), "hours outside 0-23"),
        "dow_range": ("order_dow", lambda c: ~c.between(0, 6), "weekdays outside 0-6"),
    },
    "prior_lines": {
        "reordered_values": ("reordered", lambda c: ~c.isin(0, 1), "reordered values other than 0 or 1"),
    },
}


def profile_table(df: DataFrame, name: str, required: list[str]) -> TableProfile:
    """Scan every row once: null counts of every column and range violations
    (nulls are skipped by the range checks)."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    checks = {k: v for k, v in RANGE_CHECKS.get(name, {}).items() if v[0] in cols}
    aggs += [F.count_if(F.coalesce(pred(F.col(col)), F.lit(False))).alias(f"_r_{k}")
             for k, (col, pred, _) in checks.items()]
    row = df.agg(*aggs).first()
    return TableProfile(name=name, rows=int(row["_rows"]),
                        nulls={c: int(row[f"_n{i}"]) for i, c in enumerate(cols)},
                        missing=sorted(c for c in required if c not in cols),
                        ranges={k: int(row[f"_r_{k}"]) for k in checks})


def table_findings(profile: TableProfile | None, name: str, error: str | None = None,
                   null_limit: float = 50.0) -> list[Finding]:
    if profile is None:
        return [Finding(name, "table_status", None, None, "error", error or "table missing or unreadable")]
    issues = []
    if profile.missing:
        issues.append(Finding(name, "missing_columns", len(profile.missing), None, "error",
                              "missing: " + ", ".join(profile.missing)))
    for col, n in profile.nulls.items():
        pct = round(100.0 * n / profile.rows, 2) if profile.rows else 0.0
        if pct > null_limit:
            issues.append(Finding(name, f"null_pct:{col}", pct, null_limit, "error",
                                  f"{pct}% nulls in {col}"))
    for check, n in profile.ranges.items():
        if n > 0:
            issues.append(Finding(name, check, n, None, "error", f"{n} {RANGE_CHECKS[name][check][2]}"))
    status = "error" if issues else "ok"
    return issues + [Finding(name, "table_status", len(issues), None, status,
                             f"{len(issues)} issue(s) in {profile.rows} rows")]


def overall_quality(findings: list[Finding], unreadable: list[str]) -> Finding:
    n_issues = sum(1 for f in findings if f.check != "table_status")
    n_issues += len(unreadable)
    if unreadable:
        status = "error"
    elif n_issues:
        status = "warning"
    else:
        status = "ok"
    return Finding("all", "overall", n_issues, None, status,
                   "unreadable: " + ", ".join(unreadable) if unreadable else f"{n_issues} issue(s)")


# ------------------------------------------------------------------ artifacts

ARTIFACTS = {"rules": ("models/trained/rules/rules_", 1.0), "als": ("models/trained/als/als_", 50.0)}


def spark_tz(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.session.timeZone")


def artifact_health(listing: DataFrame, as_of: str, max_age_days: float = 90.0,
                    artifacts=ARTIFACTS) -> list[Finding]:
    """Latest artifact per kind: exists, large enough, fresh enough."""
    lst = listing.select("path", "length", "modification_time").distinct()
    kind = None
    for name, (prefix, _) in artifacts.items():
        cond = F.col("path").startswith(prefix)
        kind = F.when(cond, F.lit(name)) if kind is None else kind.when(cond, F.lit(name))
    # A time without an offset is read as UTC, whatever the session time zone.
    has_zone = any(z in as_of[10:] for z in ("+", "-", "Z"))
    as_of_ts = F.lit(as_of).cast("timestamp") if has_zone else F.to_utc_timestamp(
        F.lit(as_of).cast("timestamp"), spark_tz(listing))
    latest = (lst.withColumn("artifact", kind).where(F.col("artifact").isNotNull())
              .groupBy("artifact")
              .agg(F.max(F.struct("modification_time", "path", "length")).alias("_l"))
              .select("artifact", F.col("_l.path").alias("path"), F.col("_l.length").alias("length"),
                      F.floor((F.unix_micros(as_of_ts) - F.unix_micros(F.col("_l.modification_time")))
                              / F.lit(86_400_000_000)).alias("age_days"))
              .collect())
    found = {r["artifact"]: r for r in latest}
    out = []
    for name, (_, min_kb) in artifacts.items():
        r = found.get(name)
        if r is None:
            out.append(Finding(name, "exists", 0, None, "error", f"no {name} artifact in the store"))
            continue
        out.append(Finding(name, "exists", 1, None, "ok", r["path"]))
        kb = r["length"] / 1024.0
        out.append(Finding(name, "min_size", kb, min_kb, "warning" if kb < min_kb else "ok",
                           f"{kb:.2f} KB"))
        age = float(r["age_days"])
        out.append(Finding(name, "max_age", age, max_age_days, "warning" if age > max_age_days else "ok",
                           f"{int(age)} days old"))
    not_ok = [f for f in out if f.status != "ok"]
    status = "error" if any(f.check == "exists" and f.status == "error" for f in out) else worst(
        f.status for f in out)
    return out + [Finding("all", "overall", len(not_ok), None, status, f"{len(not_ok)} finding(s) not ok")]


# ---------------------------------------------------------------------- drift

def ks_test(a: DataFrame, b: DataFrame, value: str, alpha: float = 0.05) -> dict:
    n_a, n_b, d = ks_statistic(a, b, value)
    p = ks_p_value(n_a, n_b, d)
    return {"n_a": n_a, "n_b": n_b, "d": d, "p_value": p, "drift": p < alpha}


def basket_size_drift(baseline_lines: DataFrame, current_lines: DataFrame, alpha: float = 0.05,
                      subject: str = "basket_size") -> list[Finding]:
    """KS test of lines per order, baseline against current (whole orders)."""
    base, cur = (materialize(lines.groupBy("order_id").agg(F.count("*").alias("n")).select("n"))
                 for lines in (baseline_lines, current_lines))
    means = (base.agg(F.avg("n").alias("m"), F.count(F.lit(1)).alias("c")).first(),
             cur.agg(F.avg("n").alias("m")).first())
    if not means[0]["c"]:
        return [Finding(subject, "baseline", None, None, "warning", "no baseline rows")]
    res = ks_test(base, cur, "n", alpha)
    mb, mc = means[0]["m"], means[1]["m"]
    diff = None if mc is None else mc - mb
    return [
        Finding(subject, "mean_baseline", mb, None, "ok", "mean lines per baseline order"),
        Finding(subject, "mean_current", mc, None, "ok", "mean lines per current order"),
        Finding(subject, "mean_diff", diff, None, "ok", "current minus baseline"),
        Finding(subject, "ks_d", res["d"], None, "ok", "largest CDF gap"),
        Finding(subject, "p_value", res["p_value"], alpha, "warning" if res["p_value"] < alpha else "ok",
                "drift detected" if res["drift"] else "no drift"),
    ]


def top_shares(lines: DataFrame, n: int) -> DataFrame:
    """The n products with most lines and their shares of all lines."""
    counts = materialize(lines.groupBy("product_id").agg(F.count("*").alias("c")))
    total = counts.agg(F.sum("c")).first()[0] or 1
    return (counts.orderBy(F.col("c").desc(), F.col("product_id").asc()).limit(n)
            .select("product_id", (F.col("c") / F.lit(total)).alias("share")))


def product_frequency_drift(baseline_lines: DataFrame, current_lines: DataFrame, top_n: int = 100,
                            min_common: int = 10, alpha: float = 0.05,
                            subject: str = "product_share") -> list[Finding]:
    """KS test of the purchase shares of products in both sides' top lists."""
    b = top_shares(baseline_lines, top_n).withColumnRenamed("share", "sb")
    c = top_shares(current_lines, top_n).withColumnRenamed("share", "sc")
    common = materialize(b.join(c, on="product_id", how="inner"))
    n_common = common.count()
    out = [Finding(subject, "n_common", n_common, min_common, "ok", "products in both top lists")]
    if n_common < min_common:
        out[0].message = "too few products in common for a test"
        return out
    res = ks_test(common.select(F.col("sb").alias("s")), common.select(F.col("sc").alias("s")), "s", alpha)
    out.append(Finding(subject, "ks_d", res["d"], None, "ok", "largest CDF gap"))
    out.append(Finding(subject, "p_value", res["p_value"], alpha, "warning" if res["p_value"] < alpha else "ok",
                       "drift detected" if res["drift"] else "no drift"))
    return out


# -------------------------------------------------------------------- metrics

METRIC_FLOORS = {"precision": 0.01, "recall": 0.01, "ndcg": 0.01, "hit_rate": 0.05}


def metric_thresholds(metrics: DataFrame, models=("ALS", "FP-Growth"), k: int = 10,
                      floors=METRIC_FLOORS) -> list[Finding]:
    """Warn when a model's metric at K falls below its floor or the model is missing."""
    present = [c for c in floors if c in metrics.columns]
    rows = {r["model"]: r for r in metrics.where(F.col("k") == k).select("model", *present).collect()}
    out = []
    for model in models:
        r = rows.get(model)
        if r is None:
            out.append(Finding(model, "present", None, None, "warning", f"no K={k} metrics for {model}"))
            continue
        for metric in present:
            v = r[metric]
            if v is None:
                continue
            floor = floors[metric]
            out.append(Finding(model, metric, v, floor, "warning" if v < floor else "ok",
                               f"{metric}@{k} below floor" if v < floor else f"{metric}@{k} ok"))
    return out


def population_stability(baseline: DataFrame, current: DataFrame, by_order: Sequence[str] = ("order_dow", "order_hour_of_day"),
                         by_line: Sequence[str] = ("department_id", "aisle_id"), floor: float = 1e-4) -> DataFrame:
    """Population stability index of each column between two tables of order lines.

    Each order counts once for the columns ``by_order``, each line for
    ``by_line``.  Null is a value of its own.  Shares below ``floor`` count as
    ``floor``, so that a value which only one side has gives a finite index.
    Returns feature, n_values and psi; no rows if a side is empty.
    """
    lines = materialize(baseline.select("order_id", *by_order, *by_line, F.lit(True).alias("is_base"))
                        .unionByName(current.select("order_id", *by_order, *by_line, F.lit(False).alias("is_base"))))

    def values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        return rows.select("is_base", F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("long").alias("value")) for c in columns])))

    found = values(lines.dropDuplicates(["is_base", "order_id"]), by_order).unionByName(values(lines, by_line))
    counts = found.groupBy("feature", "value").agg(F.count_if("is_base").alias("b"), F.count_if(~F.col("is_base")).alias("c"))
    # One row per value of a category.
    every = Window.partitionBy("feature")
    shares = (counts.withColumn("n_b", F.sum("b").over(every)).withColumn("n_c", F.sum("c").over(every)).where("n_b > 0 and n_c > 0")
              .select("feature", F.greatest(F.col("b") / F.col("n_b"), F.lit(floor)).alias("b"),
                      F.greatest(F.col("c") / F.col("n_c"), F.lit(floor)).alias("c")))
    return shares.groupBy("feature").agg(F.count("*").alias("n_values"), F.sum((F.col("c") - F.col("b")) * F.ln(F.col("c") / F.col("b"))).alias("psi"))
