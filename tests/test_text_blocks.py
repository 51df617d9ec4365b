"""Test that a review's text feature blocks are combined without a join."""

from platecast.plans.text.matrices import weighted_text_blocks
from tests.test_scale import get_physical_plan


def test_weighted_text_blocks_plan_has_no_join(shuffling, folder_of):
    assert "Join" not in get_physical_plan(
        weighted_text_blocks(shuffling, folder_of("town"))
    )
