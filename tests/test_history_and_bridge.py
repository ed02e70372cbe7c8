"""Laws of the customer history and the revenue bridge, on regular and on odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from goldleaf.plans import entities
from tests.conftest import data_dir

DETAILS = ["customer_id", "first_name", "last_name", "email_address", "phone", "company_name"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_current_versions_are_the_silver_customers(spark, folder):
    current = entities.customer_history(spark, data_dir(folder)).where("is_current").select(DETAILS)
    silver = entities.silver_customer(spark, data_dir(folder)).select(DETAILS)
    assert current.count() == silver.count()
    assert current.exceptAll(silver).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_components_add_up_to_gold_revenue(spark, folder):
    bridge = entities.order_revenue_bridge(spark, data_dir(folder))
    sign = F.when(F.col("component") == "gold_revenue", -1).otherwise(1)
    months = bridge.groupBy("order_year", "order_month").agg(F.sum(F.col("amount") * sign).alias("rest"))
    assert months.count() > 0
    assert months.where("rest <> 0").isEmpty()
