"""Small hand-built inputs with known answers."""

from pyspark.sql import SparkSession

LINE_COLUMNS = ("order_id bigint, user_id bigint, product_id bigint, reordered int, order_dow int, "
                "order_hour_of_day int, add_to_cart_order int, days_since_prior_order double, order_number int")

# Made-up orders: (order, user, number, weekday, hour, days since the last, products, reordered flags).
ORDERS = [
    (501, 71, 6, 2, 9, 20.0, [31, 32], [0, 1]),
    (502, 72, 3, 1, 22, 5.0, [31, 33, 34, 35], [1, 0, 0, 1]),
    (503, 72, 4, 6, 2, 0.0, [32, 36, 37], [1, 0, 0]),
    (504, 73, 1, 4, 13, None, [37], [0]),
]


def sample_rows():
    rows = []
    for order, user, number, dow, hour, gap, products, flags in ORDERS:
        for pos, (product, flag) in enumerate(zip(products, flags), start=1):
            rows.append((order, user, product, flag, dow, hour, pos, gap, number))
    return rows


def sample_df(spark: SparkSession):
    return spark.createDataFrame(sample_rows(), LINE_COLUMNS)


def df_with_duplicates(spark: SparkSession):
    rows = sample_rows()
    return spark.createDataFrame(rows + [rows[0]], LINE_COLUMNS)


def df_missing_columns(spark: SparkSession):
    return spark.createDataFrame([(501, 71, 31)], "order_id bigint, user_id bigint, product_id bigint")
