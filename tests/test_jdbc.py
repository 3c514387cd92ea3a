"""Option building of the JDBC sink and source (no database is opened here)."""

import pytest

from orderlens.sources import jdbc as J

URL = "jdbc:postgresql://db.example:5432/shop"  # made up for the test


def test_relation_for_table_or_query():
    assert J.source_relation(table="purchase_orders") == "purchase_orders"
    assert J.source_relation(query="SELECT order_id FROM purchase_orders;") == "(SELECT order_id FROM purchase_orders) source_query"
    with pytest.raises(ValueError):
        J.source_relation()
    with pytest.raises(ValueError):
        J.source_relation(table="a", query="SELECT 1")


def test_write_options_batch_and_connections():
    opts = J.write_options(URL, "order_lines", batch_size=5000, num_partitions=16, properties={"user": "loader"})
    assert opts == {"url": URL, "dbtable": "order_lines", "batchsize": "5000", "truncate": "false",
                    "numPartitions": "16", "user": "loader"}
    with pytest.raises(ValueError):
        J.write_options(URL, "order_lines", batch_size=0)


def test_read_options_sliced_and_plain():
    plain = J.read_options(URL, "purchase_orders")
    assert plain == {"url": URL, "dbtable": "purchase_orders", "fetchsize": "10000"}
    sliced = J.read_options(URL, "order_lines", "order_item_id", 1, 21, 8)
    assert sliced["partitionColumn"] == "order_item_id"
    assert (sliced["lowerBound"], sliced["upperBound"], sliced["numPartitions"]) == ("1", "21", "8")
    with pytest.raises(ValueError):
        J.read_options(URL, "order_lines", "order_item_id", None, 21, 8)


def test_write_mode_is_checked(spark):
    df = spark.range(1)
    with pytest.raises(ValueError):
        J.write_table(df, URL, "t", mode="upsert")
