"""Monitoring jobs: data quality, null grid, model-store audit, drift tests,
metric floors and the combined status report."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.functions.sampling import seeded_hash
from cartlens.operators import monitoring as M
from cartlens.operators import profiling as PR
from cartlens.plans import common
from cartlens.plans.common import CLEAN_CTE, SCORING_CTE
from cartlens.plans import evaluation as eval_jobs
from cartlens.session import run_folder
from cartlens.sources import stores
from cartlens.sources.tables import CORE_TABLES, SCHEMAS, apply_schema

AS_OF = "2027-01-01 00:00:00+00:00"


def _profiles(spark: SparkSession, data_dir: str):
    out = {}
    for name in CORE_TABLES:
        try:
            df = common.tables(spark, data_dir).raw(name)
            df = apply_schema(df, name)
            out[name] = (M.profile_table(df, name, [c for c, _ in SCHEMAS[name]]), None)
        except Exception as exc:  # a missing or unreadable table is a finding, not a crash
            out[name] = (None, f"missing or unreadable: {type(exc).__name__}")
    return out


def data_quality_findings(spark: SparkSession, data_dir: str) -> list[M.Finding]:
    findings, unreadable = [], []
    for name, (profile, error) in _profiles(spark, data_dir).items():
        if profile is None:
            unreadable.append(name)
        findings += M.table_findings(profile, name, error)
    return findings + [M.overall_quality(findings, unreadable)]


def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-scan quality checks of the five core tables."""
    return M.findings_frame(spark, data_quality_findings(spark, data_dir))


def null_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null percentage of every stored column of the five core tables (long form)."""
    frames = [PR.null_rates(common.tables(spark, data_dir).raw(name), name) for name in CORE_TABLES]
    return reduce(lambda a, b: a.unionByName(b), frames)


def artifact_health_findings(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                             model_stores: dict[str, str] | None = None) -> list[M.Finding]:
    if model_stores:
        sizes = {kind: (f"{kind}/", M.ARTIFACTS[kind][1]) for kind in M.ARTIFACTS}
        return M.artifact_health(stores.list_stores(spark, model_stores), as_of, artifacts=sizes)
    return M.artifact_health(common.tables(spark, data_dir).model_files, as_of)


def artifact_health(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                    model_stores: dict[str, str] | None = None) -> DataFrame:
    """Audit of the model-store listing as of a given UTC time.

    ``model_stores`` names folders that ``train_als_model`` (kind ``als``) and
    ``cross_sell_rules`` (kind ``rules``) wrote, to audit those instead of the
    listing in ``model_files``.
    """
    return M.findings_frame(spark, artifact_health_findings(spark, data_dir, as_of, model_stores))


def ks_two_sample(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """KS test of days between orders: history orders against held-out orders."""
    orders = common.tables(spark, data_dir).orders
    a = orders.where(F.col("eval_set") == "prior").dropDuplicates(["order_id"])
    b = orders.where(F.col("eval_set") == "train").dropDuplicates(["order_id"])
    res = M.ks_test(a, b, "days_since_prior_order", alpha)
    schema = "n_a bigint, n_b bigint, d double, p_value double, drift boolean"
    return spark.createDataFrame([(res["n_a"], res["n_b"], res["d"], res["p_value"], res["drift"])], schema)


class UnreadableBaseline(RuntimeError):
    """A stored drift baseline exists but cannot be read."""


def _sides(spark: SparkSession, data_dir: str, clean: DataFrame | None = None,
           baseline_path: str | None = None) -> tuple[DataFrame | None, DataFrame]:
    """(baseline, current) lines.  The baseline is the clean history, or a
    stored clean table when ``baseline_path`` is given (None if it is absent)."""
    current = common.master(spark, data_dir, "train")
    if baseline_path is not None:
        if not stores.path_exists(spark, baseline_path):
            return None, current
        try:
            base = spark.read.parquet(baseline_path).select("order_id", "product_id")
        except Exception as exc:  # present but not a readable table
            raise UnreadableBaseline(f"cannot read baseline {baseline_path}: {type(exc).__name__}") from exc
        return base, current
    return (clean if clean is not None else common.clean(spark, data_dir)), current


def _no_baseline(subject: str) -> list[M.Finding]:
    return [M.Finding(subject, "baseline", None, None, "warning", "no baseline table")]


def basket_size_drift_findings(spark, data_dir, alpha: float = 0.05, clean=None,
                               baseline_path: str | None = None) -> list[M.Finding]:
    base, cur = _sides(spark, data_dir, clean, baseline_path)
    if base is None:
        return _no_baseline("basket_size")
    return M.basket_size_drift(base, cur, alpha)


def basket_size_drift(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Lines per order, clean history baseline against held-out orders."""
    return M.findings_frame(spark, basket_size_drift_findings(spark, data_dir, alpha))


def product_frequency_drift_findings(spark, data_dir, alpha: float = 0.05, clean=None,
                                     baseline_path: str | None = None) -> list[M.Finding]:
    base, cur = _sides(spark, data_dir, clean, baseline_path)
    if base is None:
        return _no_baseline("product_share")
    return M.product_frequency_drift(base, cur, alpha=alpha)


def product_frequency_drift(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Top-100 product shares, clean history baseline against held-out lines."""
    return M.findings_frame(spark, product_frequency_drift_findings(spark, data_dir, alpha))


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability index of weekday, hour, department and aisle, clean history baseline against held-out orders."""
    return M.population_stability(common.clean(spark, data_dir), common.master(spark, data_dir, "train"))


def drift_self_check(spark: SparkSession, data_dir: str, seed: int = 42, alpha: float = 0.05) -> DataFrame:
    """Both drift tests between two seeded random halves of whole clean orders."""
    clean = common.clean_shared(spark, data_dir)
    half = F.pmod(seeded_hash(seed, F.col("order_id")), F.lit(2))
    a = clean.where(half == 0)
    b = clean.where(half == 1)
    found = (M.basket_size_drift(a, b, alpha, subject="self_basket_size")
             + M.product_frequency_drift(a, b, alpha=alpha, subject="self_product_share"))
    return M.findings_frame(spark, found)


def metric_thresholds_of(metrics: DataFrame) -> list[M.Finding]:
    return M.metric_thresholds(metrics)


def metric_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric floors at K = 10 for the ALS and FP-Growth scorecards."""
    return M.findings_frame(spark, M.metric_thresholds(eval_jobs.compare_models(spark, data_dir, only_k=None)))


REPORT_SCHEMA = T.StructType([T.StructField("section", T.StringType())] + list(M.FINDING_SCHEMA.fields))


def monitor_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   as_of: str = AS_OF, baseline_path: str | None = None) -> DataFrame:
    """Run every monitoring section, roll the findings into one status, save JSON.

    A section that raises becomes a single 'section_failed' error row; the
    other sections still run.  With ``baseline_path`` the drift sections
    compare against that stored clean table: a missing one is a warning, an
    unreadable one fails its section.  The saved report carries its UTC run time,
    the overall status, the issue count, a real boolean drift flag and the
    findings.
    """
    out_dir = out_dir or run_folder(spark, "monitor")
    run_time = dt.datetime.now(dt.timezone.utc)
    shared: dict[str, DataFrame] = {}

    def clean() -> DataFrame:
        if "clean" not in shared:
            shared["clean"] = common.clean_shared(spark, data_dir)
        return shared["clean"]

    sections = {
        "data_quality": lambda: data_quality_findings(spark, data_dir),
        "artifact_health": lambda: artifact_health_findings(spark, data_dir, as_of),
        "basket_size_drift": lambda: basket_size_drift_findings(
            spark, data_dir, clean=None if baseline_path else clean(), baseline_path=baseline_path),
        "product_frequency_drift": lambda: product_frequency_drift_findings(
            spark, data_dir, clean=None if baseline_path else clean(), baseline_path=baseline_path),
        "metric_thresholds": lambda: M.metric_thresholds(
            eval_jobs.evaluate_rule_recommender(spark, data_dir, f"{out_dir}/metrics", clean=clean())),
    }
    rows = []
    for section, run in sections.items():
        try:
            found = run()
        except Exception as exc:  # one failing section must not stop the report
            found = [M.Finding(section, "section_failed", None, None, "error", f"{type(exc).__name__}: {exc}")]
        rows += [(section, *f.row()) for f in found]
    not_ok = sum(1 for r in rows if r[5] != "ok")
    overall = M.worst(r[5] for r in rows)
    rows.append(("overall", "report", "status", None, None, overall, str(not_ok)))
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    drift = any(r[0].endswith("drift") and r[2] == "p_value" and r[5] == "warning" for r in rows)
    doc = report.agg(F.collect_list(F.struct(*report.columns, (F.col("status") != "ok").alias("is_issue")))
                     .alias("findings")).select(
        F.lit(run_time.isoformat()).alias("run_time_utc"), F.lit(overall).alias("status"),
        F.lit(not_ok).alias("n_issues"), F.lit(drift).alias("drift_detected"), "findings")
    stores.save_report(doc, f"{out_dir}/report")
    return report


# DuckDB statements of the same results, over views named after the tables.
NULL_RATE_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"round(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 2) AS null_pct FROM {t}"
    for t in CORE_TABLES for c, _ in SCHEMAS[t])

ARTIFACT_HEALTH_SQL = """
WITH l AS (SELECT DISTINCT path, length, modification_time FROM model_files),
k AS (SELECT *, CASE WHEN starts_with(path, 'models/trained/rules/rules_') THEN 'rules'
                     WHEN starts_with(path, 'models/trained/als/als_') THEN 'als' END AS artifact FROM l),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artifact
                                                        ORDER BY modification_time DESC, path DESC) AS r
                          FROM k WHERE artifact IS NOT NULL) WHERE r = 1),
want AS (SELECT * FROM (VALUES ('rules', 1.0, 1), ('als', 50.0, 2)) v(artifact, min_kb, ord)),
f AS (
  SELECT w.artifact AS subject, 'exists' AS "check", CASE WHEN l.path IS NULL THEN 0.0 ELSE 1.0 END AS value,
         CAST(NULL AS DOUBLE) AS threshold, CASE WHEN l.path IS NULL THEN 'error' ELSE 'ok' END AS status,
         coalesce(l.path, 'no ' || w.artifact || ' artifact in the store') AS message
  FROM want w LEFT JOIN latest l USING (artifact)
  UNION ALL
  SELECT l.artifact, 'min_size', l.length / 1024.0, w.min_kb,
         CASE WHEN l.length / 1024.0 < w.min_kb THEN 'warning' ELSE 'ok' END, printf('%.2f KB', l.length / 1024.0)
  FROM want w JOIN latest l USING (artifact)
  UNION ALL
  SELECT l.artifact, 'max_age', a.days, 90.0, CASE WHEN a.days > 90 THEN 'warning' ELSE 'ok' END,
         CAST(CAST(a.days AS BIGINT) AS VARCHAR) || ' days old'
  FROM latest l, LATERAL (SELECT CAST(floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(l.modification_time))
                                            / 86400000000.0) AS DOUBLE) AS days) a)
SELECT * FROM f
UNION ALL
SELECT 'all', 'overall', count(*) FILTER (WHERE status <> 'ok'), NULL,
       CASE WHEN count(*) FILTER (WHERE "check" = 'exists' AND status = 'error') > 0 THEN 'error'
            WHEN count(*) FILTER (WHERE status <> 'ok') > 0 THEN 'warning' ELSE 'ok' END,
       CAST(count(*) FILTER (WHERE status <> 'ok') AS VARCHAR) || ' finding(s) not ok'
FROM f"""

# Kolmogorov's series for the KS p-value when the samples differ in size.
_KS_CTE = """
ks_counts AS (SELECT v, count(*) FILTER (WHERE side = 'a') AS ca, count(*) FILTER (WHERE side = 'b') AS cb
              FROM ks_input WHERE v IS NOT NULL GROUP BY v),
ks_cum AS (SELECT sum(ca) OVER w / sum(ca) OVER () AS fa, sum(cb) OVER w / sum(cb) OVER () AS fb,
                  sum(ca) OVER () AS na, sum(cb) OVER () AS nb
           FROM ks_counts WINDOW w AS (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
ks_d AS (SELECT CAST(max(na) AS BIGINT) AS n_a, CAST(max(nb) AS BIGINT) AS n_b, max(abs(fa - fb)) AS d FROM ks_cum),
ks AS (SELECT n_a, n_b, d,
              CASE WHEN d * sqrt(n_a * n_b / (n_a + n_b)) < 0.2 THEN 1.0
                   ELSE least(1.0, greatest(0.0, 2 * (SELECT sum(CASE WHEN j % 2 = 1 THEN 1 ELSE -1 END
                                                         * exp(-2 * j * j * (d * d * n_a * n_b / (n_a + n_b))))
                                                      FROM range(1, 201) t(j)))) END AS p_value
       FROM ks_d)"""

KS_TWO_SAMPLE_SQL = """
WITH ks_input AS (
  SELECT 'a' AS side, days_since_prior_order AS v FROM (SELECT DISTINCT * FROM basket_orders WHERE eval_set = 'prior')
  UNION ALL
  SELECT 'b', days_since_prior_order FROM (SELECT DISTINCT * FROM basket_orders WHERE eval_set = 'train')),
""" + _KS_CTE + " SELECT n_a, n_b, d, p_value, p_value < 0.05 AS drift FROM ks"

BASKET_SIZE_DRIFT_SQL = "WITH " + CLEAN_CTE + """,
train_orders AS (SELECT DISTINCT order_id FROM basket_orders WHERE eval_set = 'train'),
cur AS (SELECT h.order_id, count(*) AS n FROM holdout_lines h JOIN train_orders USING (order_id) GROUP BY h.order_id),
base AS (SELECT order_id, count(*) AS n FROM clean GROUP BY order_id),
ks_input AS (SELECT 'a' AS side, CAST(n AS DOUBLE) AS v FROM base UNION ALL SELECT 'b', n FROM cur),
""" + _KS_CTE + """
SELECT 'basket_size' AS subject, 'mean_baseline' AS "check", (SELECT avg(n) FROM base) AS value,
       CAST(NULL AS DOUBLE) AS threshold, 'ok' AS status, 'mean lines per baseline order' AS message
UNION ALL SELECT 'basket_size', 'mean_current', (SELECT avg(n) FROM cur), NULL, 'ok', 'mean lines per current order'
UNION ALL SELECT 'basket_size', 'mean_diff', (SELECT avg(n) FROM cur) - (SELECT avg(n) FROM base), NULL, 'ok',
                 'current minus baseline'
UNION ALL SELECT 'basket_size', 'ks_d', d, NULL, 'ok', 'largest CDF gap' FROM ks
UNION ALL SELECT 'basket_size', 'p_value', p_value, 0.05, CASE WHEN p_value < 0.05 THEN 'warning' ELSE 'ok' END,
                 CASE WHEN p_value < 0.05 THEN 'drift detected' ELSE 'no drift' END FROM ks"""

METRIC_THRESHOLDS_SQL = "WITH " + SCORING_CTE + """,
cards AS (SELECT 'FP-Growth' AS model, * FROM rule_card WHERE k = 10),
m AS (SELECT * FROM (VALUES ('ALS', 1), ('FP-Growth', 2)) v(model, ord)),
floors AS (SELECT * FROM (VALUES ('precision', 0.01, 1), ('recall', 0.01, 2), ('ndcg', 0.01, 3),
                                 ('hit_rate', 0.05, 4)) v(metric, floor, o)),
vals AS (SELECT c.model, f.metric, f.floor,
                CASE f.metric WHEN 'precision' THEN c.precision WHEN 'recall' THEN c.recall
                              WHEN 'ndcg' THEN c.ndcg ELSE c.hit_rate END AS v
         FROM cards c CROSS JOIN floors f)
SELECT m.model AS subject, 'present' AS "check", CAST(NULL AS DOUBLE) AS value, CAST(NULL AS DOUBLE) AS threshold,
       'warning' AS status, 'no K=10 metrics for ' || m.model AS message
FROM m WHERE m.model NOT IN (SELECT model FROM cards)
UNION ALL
SELECT model, metric, v, floor, CASE WHEN v < floor THEN 'warning' ELSE 'ok' END,
       metric || '@10 ' || CASE WHEN v < floor THEN 'below floor' ELSE 'ok' END
FROM vals WHERE v IS NOT NULL"""

POPULATION_STABILITY_SQL = "WITH " + CLEAN_CTE + """,
cur AS (
  SELECT h.order_id, o.order_dow, o.order_hour_of_day, c.department_id, c.aisle_id
  FROM holdout_lines h JOIN (SELECT DISTINCT * FROM basket_orders WHERE eval_set = 'train') o USING (order_id)
  LEFT JOIN catalog c ON c.product_id = h.product_id),
both_sides AS (
  SELECT 'b' AS side, order_id, order_dow, order_hour_of_day, department_id, aisle_id FROM clean
  UNION ALL SELECT 'c', * FROM cur),
by_order AS (SELECT DISTINCT side, order_id, order_dow, order_hour_of_day FROM both_sides),
found AS (
  SELECT side, 'order_dow' AS feature, CAST(order_dow AS BIGINT) AS value FROM by_order
  UNION ALL SELECT side, 'order_hour_of_day', order_hour_of_day FROM by_order
  UNION ALL SELECT side, 'department_id', department_id FROM both_sides
  UNION ALL SELECT side, 'aisle_id', aisle_id FROM both_sides),
totals AS (SELECT feature, count(*) FILTER (WHERE side = 'b') AS nb, count(*) FILTER (WHERE side = 'c') AS nc FROM found GROUP BY feature),
shares AS (
  SELECT f.feature, f.value, greatest(count(*) FILTER (WHERE side = 'b') / any_value(nb), 0.0001) AS b,
         greatest(count(*) FILTER (WHERE side = 'c') / any_value(nc), 0.0001) AS c
  FROM found f JOIN totals t USING (feature) WHERE nb > 0 AND nc > 0 GROUP BY f.feature, f.value)
SELECT feature, count(*) AS n_values, sum((c - b) * ln(c / b)) AS psi FROM shares GROUP BY feature"""
