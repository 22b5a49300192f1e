import json

import pytest

from slotcast.plans.lookups import RULE_COLUMNS
from slotcast.previews.policy import daily_run, policy_documents
from slotcast.reports.messages import display_rule_gaps
from slotcast.reports.policy import policy_rows, render_slot_text, slot_display_rules
from tests.support import (
    LARGE_SCALE_SETTINGS,
    DEFAULT_ROWS,
    bag,
    settings,
    slot,
    run_reference_sql,
)

AMBIGUOUS_TIMINGS = [*DEFAULT_ROWS["exposure_slot_attr"], ("3", "9", None, None, 1, 1)]


def test_fan_out_multiplies_links_and_keeps_slots_without_groups_or_models(
    spark, source_of
):
    source = source_of(
        slot=[slot(slot_id, all_stb_mdl_yn="Y") for slot_id in range(1, 7)],
        slot_seg=[(1, 1), (1, 2), (2, 1), (3, 1), (4, 1), (4, 1), (5, 8), (5, 9)],
        slot_stb_model=[
            (1, "G0"),
            (1, "G1"),
            (3, "G5"),
            (4, "G1"),
            (5, "G0"),
            (6, "G0"),
        ],
    )
    models = [("G0", "m1"), ("G0", "m2"), ("G1", "m3")]
    expected = [(1, seg_id, *model) for seg_id in (1, 2) for model in models]
    expected += [
        (2, 1, None, None),
        (3, 1, "G5", None),
        (4, 1, "G1", "m3"),
        (4, 1, "G1", "m3"),
    ]
    policy_df = policy_rows(spark, source).select(
        "slot_id", "seg_id", "stb_group", "stb_model"
    )
    assert bag(policy_df) == bag(expected)


def test_text_is_rendered_from_template_when_text_id_is_set(spark, source_of):
    slots = [slot(1, text_id=1), slot(2, text_id=2), slot(3, text_id=99)]
    slots.append(
        slot(4, manual_text='["ㅴacc_colorㅴ a ㅴacc_colorㅴ", "ㅴbase_colorㅴ"]')
    )
    rendered = render_slot_text(spark, source_of(slot=slots)).collect()
    prefix = '<span style="color:#FFF">Hi</span><span style="color:#F00"><b>'
    assert {row.slot_id: json.loads(row.txt) for row in rendered} == {
        1: [prefix, '</b></span><span style="color:#FFF">now</span>'],
        2: [prefix, None],
        3: [None, None],
        4: ["#F00 a #F00", "#FFF"],
    }


def test_accent_token_is_replaced_before_base_token(spark, source_of):
    colors = [("acc_color", "<ㅴbase_colorㅴ>"), ("base_color", "$1ㅴacc_colorㅴ")]
    source = source_of(
        slot=[slot(1, manual_text="ㅴacc_colorㅴ")], system_setting=colors
    )
    assert render_slot_text(spark, source).first().txt == "<$1ㅴacc_colorㅴ>"


def test_missing_color_nulls_manual_text_even_without_tokens(spark, source_of):
    source = source_of(slot=[slot(1)], system_setting=[("base_color", "#FFF")])
    assert bag(render_slot_text(spark, source)) == bag([(1, "manual", None)])


def test_display_keys_are_blank_or_omitted_depending_on_menu(spark, source_of):
    zapping, epg, breaktime, specific, general = RULE_COLUMNS
    expected = {
        "1": {zapping: "", breaktime: "10,5", specific: 20},
        "2": {zapping: "3,60", epg: 7},
        "3": {zapping: "", general: "8,4"},
        "4": {zapping: "", general: ""},
        "5": {zapping: "", general: ""},
        "6": {zapping: "", epg: ""},
        "99": {zapping: "", general: ""},
        "": {zapping: "", general: ""},
    }
    slots = [
        slot(i, exposure_id=exposure_id or None)
        for i, exposure_id in enumerate(expected)
    ]
    source = source_of(slot=slots, slot_seg=[(row["slot_id"], 1) for row in slots])
    documents = [
        json.loads(row.document) for row in policy_documents(spark, source).collect()
    ]
    assert expected == {
        document["exposure_id"]: {
            name: document[name] for name in RULE_COLUMNS if name in document
        }
        for document in documents
    }


def expected_documents(source: str):
    decoded = {
        row["slot_id"]: row for row in run_reference_sql(source, "decode_slot_payloads")
    }
    display_keys = {
        "menu001": {"display_epg_policy"},
        "menu009": {"display_breaktime_policy", "display_specific_policy"},
    }
    for row in run_reference_sql(source, "policy_rows"):
        if decoded[row["slot_id"]]["status"] == "ok":
            row |= {
                "txt": decoded[row["slot_id"]]["txt"],
                "ext_info": json.loads(row["ext_info"]),
            }
            row |= {"@timestamp": "2024-01-14T12:00:00", "polling_time": "4"}
            included_keys = display_keys.get(row["menu_id"], {"display_general_policy"})
            yield {
                name: "" if value is None else value
                for name, value in row.items()
                if name in included_keys or not name.startswith("display_")
            }


def without_repeated_keys(members: list) -> dict:
    assert len(members) == len(dict(members))
    return dict(members)


def test_documents_match_row_by_row_reference(spark, any_source):
    rows = policy_documents(spark, any_source).collect()
    documents = [
        json.loads(row.document, object_pairs_hook=without_repeated_keys)
        for row in rows
    ]
    assert bag(json.dumps(document, sort_keys=True) for document in documents) == bag(
        json.dumps(document, sort_keys=True)
        for document in expected_documents(any_source)
    )
    for row, document in zip(rows, documents):
        assert (
            row.key_count == len(document) == (34 if row.menu_id == "menu009" else 33)
        )
        for name in row.asDict().keys() - {"document", "key_count"}:
            is_stringified = name in RULE_COLUMNS and name in document
            assert row[name] == (
                str(document[name]) if is_stringified else document.get(name)
            )


@pytest.mark.parametrize("query", [policy_rows, slot_display_rules, daily_run])
def test_ambiguous_timing_raises_when_referenced(spark, source_of, query):
    source = source_of(
        slot=[slot(1)], slot_seg=[(1, 1)], exposure_slot_attr=AMBIGUOUS_TIMINGS
    )
    with pytest.raises(Exception, match="several rows for placement 3"):
        query(spark, source).count()


@pytest.mark.parametrize("query", [policy_rows, render_slot_text])
def test_ambiguous_color_raises(spark, source_of, query):
    colors = [*DEFAULT_ROWS["system_setting"], ("acc_color", "#0F0")]
    source = source_of(slot=[slot(1)], slot_seg=[(1, 1)], system_setting=colors)
    with pytest.raises(Exception, match="several rows for one colour"):
        query(spark, source).count()


@pytest.mark.parametrize(
    "session_settings", [{}, LARGE_SCALE_SETTINGS], ids=["small", "at_scale"]
)
def test_ambiguous_timing_is_ignored_for_slots_without_policy_rows(
    spark, source_of, session_settings
):
    source = source_of(
        slot=[
            slot(1, exposure_id="1"),
            slot(2),
            slot(3),
            slot(4, start_dt="20250101000000"),
        ],
        slot_seg=[(1, 1), (2, 8), (4, 1)],
        exposure_slot_attr=AMBIGUOUS_TIMINGS,
    )
    with settings(spark, session_settings):
        assert [row.slot_id for row in policy_rows(spark, source).collect()] == [1]
        assert dict(daily_run(spark, source).collect())["published"] == 1


def test_display_rule_gaps_reports_blank_dropped_and_ambiguous_timings(
    spark, source_of
):
    slots = [slot(i, exposure_id=str(i)) for i in (1, 2, 3, 6)]
    gaps_df = display_rule_gaps(
        spark, source_of(slot=slots, exposure_slot_attr=AMBIGUOUS_TIMINGS)
    )
    assert bag(gaps_df.select("exposure_id", "rule", "problem")) == bag(
        [
            ("3", "display_general_policy", "ambiguous"),
            ("6", "display_general_policy", "dropped"),
            ("6", "display_epg_policy", "blank"),
        ]
    )
