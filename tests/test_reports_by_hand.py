"""Test reports against hand-computed results on a small dataset, independently of their SQL."""

import pytest
from slotcast.reports.messages import display_rule_gaps, unresolved_color_tokens
from slotcast.reports.quality import duplicate_slots, schedule_validation
from tests.support import report, slot, write_source

# Slots 1, 2 and 5 are active at noon on 15 January; slots 1 and 3 are active the day before.
SLOTS = [
    slot(1, file_saved_name="a.png", all_stb_mdl_yn="Y"),
    slot(2, start_dt="20240115000000", end_dt="20240115235959"),
    slot(
        3, start_dt="20240113000000", end_dt="20240114120000", file_saved_name="b.png"
    ),
    slot(
        4, start_dt="20240115080000", end_dt="20240115110000", apply_dt="20240114120010"
    ),
    slot(
        5,
        start_dt="20240115200000",
        end_dt=None,
        exposure_id="2",
        nudge_id="14",
        service_id="c",
    ),
]
LINKS = [(1, 1), (1, 1), (1, 2), (2, 1), (3, 2), (4, 8), (5, 7)]
REPORTS = [
    report("a", 1, "2"),
    report("a", 2, "1,2"),
    report("b", 3, "1,2,9", exclude_all_yn="Y"),
    report("c", 4, "1,07", exclude_menu_ids="menu003"),
    report("d", 5),
]
SECONDS_PER_DAY = 86_400

# For large results, compare only the rows that match these predicates.
REPORT_FILTERS = {
    "policy_volume_cube": "rolled_up >= 6",
    "history_daily_churn": "save_date = '20240115'",
    "schedule_calendar": "seg_id = 1 AND target_day IN ('20240115', '20240120', '20240121')",
    "build_hour_losses": "target_day = '20240115' AND build_hour IN (10, 11)",
    "segment_coverage_gaps": "seg_id = 2",
    "reference_audit": "dangling_rows > 0",
    "column_profile": "column_name = 'stb_id'",
    "menu_opt_outs": "menu_id = 'menu003'",
    "approx_schedule_quantiles": "measure = 'lead'",
}


@pytest.fixture(scope="module")
def small_source(tmp_path_factory):
    table_rows = {
        "slot": SLOTS,
        "slot_seg": LINKS,
        "slot_stb_model": [(1, "G0"), (3, "G1")],
    }
    return write_source(
        tmp_path_factory.mktemp("small"), stb_info=REPORTS, **table_rows
    )


def test_schedule_validation_reports_each_problem_type(spark, source_of):
    slots = [
        slot(1),
        slot(2, start_dt=None),
        slot(3, start_dt="20240230000000", end_dt="soon"),
    ]
    slots += [
        slot(4, end_dt="20240101000000"),
        slot(5, end_dt=None),
        slot(6, end_dt=None, nudge_id="14"),
    ]
    problems_df = schedule_validation(spark, source_of(slot=slots)).select(
        "slot_id", "problem"
    )
    assert sorted(problems_df.collect()) == [
        (2, "missing_start"),
        (3, "bad_end"),
        (3, "bad_start"),
        (4, "ends_before_start"),
        (5, "instant_only"),
    ]


def test_duplicate_slots_match_on_content_and_targets_ignoring_editor(spark, source_of):
    slots = [slot(1), slot(2, apply_user_id="other"), slot(3), slot(4, ext_info="")]
    source = source_of(slot=slots, slot_seg=[(1, 1), (2, 1), (2, 1), (3, 2), (4, 1)])
    assert sorted(duplicate_slots(spark, source).collect()) == [(1, 1, 2), (2, 1, 2)]


def test_malformed_color_tokens_are_reported(spark, source_of):
    # These tokens are intentionally malformed.
    malformed = [
        "ㅴacc_colourㅴ",
        "ㅴacc-colorㅴ",
        "ㅴacc colorㅴ",
        "ㅴacc_color",
        "ㅴ강조색ㅴ",
        "ㅴ",
    ]
    texts = [
        f'["{token};", "ㅴbase_colorㅴ"]' for token in [*malformed, "ㅴacc_colorㅴ"]
    ]
    source = source_of(slot=[slot(i, manual_text=text) for i, text in enumerate(texts)])
    unresolved_df = unresolved_color_tokens(spark, source).select("slot_id", "token")
    assert sorted(unresolved_df.collect()) == list(enumerate(malformed))


def test_blank_zapping_timing_is_reported_only_for_its_placement(spark, source_of):
    timings = [("2", "2", None, 60, 7, None), ("3", "3", None, None, 8, 4)]
    source = source_of(
        slot=[slot(1, exposure_id="2"), slot(2)], exposure_slot_attr=timings
    )
    assert display_rule_gaps(spark, source).collect() == [
        ("2", "menu001", 1, 1, "zapping_policy", "blank")
    ]
