"""Test each extract against its reference SQL query."""

import pytest

from feedwright.extracts import batches, rows, sql, values
from feedwright.loads import sql as loads
from feedwright.plans import sql as rules
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    values.renamed_till_lines: sql.RENAMED_POS_LINES,
    values.labelled_appointments: sql.LABELLED_APPOINTMENTS,
    values.stamped_links: sql.TIMESTAMPED_PET_LINKS,
    values.defaulted_pet_details: sql.DEFAULTED_PET_DETAILS,
    values.canonical_pet_names: sql.CANONICAL_PET_NAMES,
    values.single_spaced_pet_notes: sql.NORMALIZED_PET_NOTES,
    values.known_birth_dates: sql.KNOWN_BIRTH_DATES,
    values.pet_flag_texts: sql.PET_FLAG_STRINGS,
    values.appointment_channels: sql.APPOINTMENT_CHANNELS,
    values.local_appointment_times: sql.LOCAL_APPOINTMENT_TIMES,
    values.walk_ins: sql.WALK_INS,
    values.unused_slots: sql.UNUSED_SLOTS,
    values.composed_booking_texts: sql.CONCATENATED_BOOKING_FIELDS,
    values.printed_prices: sql.FORMATTED_PRICES,
    values.service_classes: sql.SERVICE_CLASSES,
    rows.customers_of_run: sql.CUSTOMERS_IN_RUN,
    rows.changed_till_lines: sql.CHANGED_POS_LINES,
    rows.recently_sold_lines: sql.RECENTLY_SOLD_LINES,
    rows.links_of_run: sql.PET_LINKS_IN_RUN,
    rows.distinct_card_holders: sql.DISTINCT_CARD_HOLDERS,
    rows.first_links: sql.EARLIEST_PET_LINKS,
    rows.counted_registrations: sql.REGISTRATION_COUNTS,
    rows.animals_per_species: sql.ANIMALS_PER_SPECIES,
    rows.pets_per_customer: rules.PET_COUNTS,
    rows.links_with_totals: sql.LINKS_WITH_TOTALS,
    rows.memberships_per_card: sql.MEMBERSHIPS_PER_CARD,
    rows.unambiguous_items: sql.UNAMBIGUOUS_ITEMS,
    rows.work_orders_with_stores: sql.WORK_ORDERS_WITH_STORES,
    rows.cards_with_pet_counts: sql.CARDS_WITH_PET_COUNTS,
    rows.cards_with_memberships: sql.CARDS_WITH_MEMBERSHIPS,
    rows.card_spellings: sql.CARD_NUMBER_VARIANTS,
    rows.numbered_till_lines: sql.POS_LINES_WITH_SKU_AND_SITE,
    rows.visits_of_window: sql.VISITS_IN_WINDOW,
    rows.keepers_with_pets: sql.OWNERS_WITH_PETS,
    batches.member_summaries: rules.LOYALTY_BATCH,
    batches.pet_profiles: rules.PET_BATCH,
    batches.service_bookings: rules.BOOKING_BATCH,
    batches.transaction_details: rules.APRIL_TRANSACTIONS,
    batches.members_after_run: sql.MEMBERS_AFTER_RUN,
    batches.pets_after_run: loads.PETS_AFTER_RELOAD,
    batches.bookings_after_run: loads.BOOKINGS_AFTER_HISTORY,
    batches.first_booking_table: sql.BOOKING_HISTORY,
    batches.transaction_run_counts: sql.TRANSACTION_RUN_COUNTS,
    batches.staged_till_lines: loads.STAGED_SALES,
    batches.bookings_as_received: sql.BOOKINGS_ROUND_TRIP,
    batches.members_as_received: sql.MEMBERS_ROUND_TRIP,
}


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_matches_sql(result_of, folder, job):
    assert_matches_sql(result_of(job), folder, EXPECTED_SQL[job])
