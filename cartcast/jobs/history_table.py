"""Write the purchase history as a single denormalized table."""

from pyspark.sql import DataFrame

from cartcast.operators.history import lines_with_headers


def write_order_history(
    orders: DataFrame, lines: DataFrame, output_folder: str
) -> DataFrame:
    """Write order lines joined with their order headers to ``<output_folder>/order_history``.

    Each file is sorted by user, order number and cart position. The output is not repartitioned by
    user, which would require a second shuffle of the largest table.
    """
    path = f"{output_folder}/order_history"
    history = lines_with_headers(orders, lines)
    sorted_history = history.sortWithinPartitions(
        "user_id", "order_number", "add_to_cart_order"
    )
    sorted_history.write.parquet(path, mode="overwrite")
    return orders.sparkSession.read.schema(history.schema).parquet(path)
