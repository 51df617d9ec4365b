"""Tests that listings are joined to restaurants without a broadcast."""

from platecast.plans.records.restaurants import merged_listings
from tests.test_scale import get_physical_plan


def test_merged_listings_avoids_broadcast_joins(spark, folder_of):
    assert "Broadcast" not in get_physical_plan(
        merged_listings(spark, folder_of("town"))
    )
