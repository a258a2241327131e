"""Tests for the preset's value lists, which are duplicated here to catch accidental edits."""

import pytest

from tripcast import preset

MEASURES_BY_NAME = {measure.name: measure for measure in preset.SESSION_MEASURES}


@pytest.mark.parametrize(
    "name, column, values",
    [
        (
            "type_active_pct",
            "action_type",
            "booking_request booking_response message_post modify partner_callback submit",
        ),
        ("type_passive_pct", "action_type", "click data view"),
        (
            "action_ndf_high_pct",
            "action",
            "host_summary uptodate manage_listing phone_verification_modal set_user recommend",
        ),
        (
            "action_ndf_low_pct",
            "action",
            "message_to_host_focus phone_verification_success slideshow message_to_host_change "
            "agree_terms_check 12 pending change complete_status ajax_price_and_availability "
            "itinerary requested receipt guest_booked_elsewhere email_itinerary_colorbox "
            "add_guests",
        ),
        (
            "action_ndf_very_low_pct",
            "action",
            "receipt guest_booked_elsewhere email_itinerary_colorbox add_guests",
        ),
        (
            "detail_ndf_low_pct",
            "action_detail",
            "at_checkpoint message_to_host_focus phone_verification_success message_to_host_change "
            "change_or_alter alteration_field guest_itinerary pending p5 post_checkout_action "
            "guest_receipt",
        ),
    ],
)
def test_action_groups_contain_expected_values(name, column, values):
    share = MEASURES_BY_NAME[name]
    assert (share.condition.column, share.strict) == (column, False)
    assert sorted(share.condition.values) == sorted(values.split())
