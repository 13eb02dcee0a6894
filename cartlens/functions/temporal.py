"""Temporal bins of an order: weekend flag, time of day, days since the prior order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time-of-day labels for hours 0-5, 6-11, 12-17 and 18-23.
TIME_OF_DAY_LABELS = ("madrugada", "mañana", "tarde", "noche")
# Gap labels for 0 days, (0, 7], (7, 14], (14, 30] and above 30 days.
DAYS_BUCKET_LABELS = ("mismo_día", "semana", "quincenal", "mensual", "más_de_un_mes")
# Weekday names for order_dow 0 (Saturday) through 6 (Friday).
WEEKDAY_NAMES = ("Sábado", "Domingo", "Lunes", "Martes", "Miércoles", "Jueves", "Viernes")


def is_weekend(dow: Column) -> Column:
    """1 when the weekday is Saturday (0) or Sunday (1), else 0, also for nulls."""
    return F.when(dow.isin(0, 1), F.lit(1)).otherwise(F.lit(0))


def time_of_day(hour: Column, labels=TIME_OF_DAY_LABELS) -> Column:
    """Bins closed on the right as (-1,5], (5,11], (11,17], (17,23]; other values null."""
    return (F.when((hour >= 0) & (hour <= 5), F.lit(labels[0]))
            .when((hour >= 6) & (hour <= 11), F.lit(labels[1]))
            .when((hour >= 12) & (hour <= 17), F.lit(labels[2]))
            .when((hour >= 18) & (hour <= 23), F.lit(labels[3])))


def days_bucket(gap: Column, labels=DAYS_BUCKET_LABELS) -> Column:
    """Bins (-1,0], (0,7], (7,14], (14,30], above 30; null or negative gaps give null."""
    return (F.when(gap == 0, F.lit(labels[0]))
            .when((gap > 0) & (gap <= 7), F.lit(labels[1]))
            .when((gap > 7) & (gap <= 14), F.lit(labels[2]))
            .when((gap > 14) & (gap <= 30), F.lit(labels[3]))
            .when(gap > 30, F.lit(labels[4])))


def weekday_name(dow: Column) -> Column:
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when((dow >= 0) & (dow <= 6), F.element_at(names, (dow + 1).cast("int")))
