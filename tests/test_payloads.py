"""Test decoding of slot text and ext_info payloads. Malformed inputs are intentional."""

import json
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotcast.functions.ids import exact_id, split_ids
from slotcast.functions.payloads import decode_json, decode_text
from slotcast.previews.policy import policy_documents
from slotcast.reports.policy import decode_slot_payloads
from slotcast.reports.quality import ext_info_field_types
from tests.support import bag, slot

INVALID = object()


def apply(spark, column_func, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_func(F.col("text"))).collect())


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def test_decode_text_accepts_single_and_double_quotes(spark):
    expected = {
        "[]": [],
        '["a", "b"]': ["a", "b"],
        "['안녕', \"it's\"]": ["안녕", "it's"],
        r"""['it\'s', 'say "hi"', "\"\\\/\né😀"]""": ["it's", 'say "hi"', '"\\/\né😀'],
        ' \n[ "a" , ]\t': ["a"],
        '["a,]"]': ["a,]"],
        '["", "raw\ttab"]': ["", "raw\ttab"],
    }
    assert apply(spark, decode_text, expected) == expected


def test_decode_text_returns_null_unless_input_is_a_single_string_list(spark):
    texts = [
        None,
        "",
        "prose",
        '"a"',
        "[,]",
        '["a",,]',
        '["a",null]',
        "[7]",
        '[["a"]]',
        '("a",)',
    ]
    texts += [
        '["a"] x',
        '["a"]["b"]',
        '["a" "b"]',
        '["a',
        "[\"a']",
        r'["\x41"]',
        '["two\nlines"]',
    ]
    assert apply(spark, decode_text, texts) == dict.fromkeys(texts)


def test_decode_text_does_not_truncate_long_input(spark):
    items = ['\\"가' * 100_000, *["x"] * 100_000]
    valid = json.dumps(items, ensure_ascii=False)
    assert apply(spark, decode_text, [valid, valid + "!"]) == {
        valid: items,
        valid + "!": None,
    }


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.lists(st.text()), min_size=20))
def test_any_list_of_strings_round_trips(spark, lists):
    expected = {json.dumps(items): items for items in lists}
    expected |= {json.dumps(items, ensure_ascii=False): items for items in lists}
    assert apply(spark, decode_text, expected) == expected


def test_decode_json_matches_strict_parser_on_fuzzed_documents(spark):
    rng = Random(3)
    seeds = [
        '{"a":[1,2.5,null],"a":"x","b":{"c":true}}',
        '[{"k":"]"},-3]',
        '"s"',
        "12",
        "null",
    ]
    texts = {
        *seeds,
        "",
        " ",
        "NaN",
        "-Infinity",
        "1,2",
        '1,"x"]',
        "[1]]",
        "{'a':1}",
        "01",
        "[1,]",
    }
    for _ in range(3000):
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *'[]{},:"\\ \n1x'])
            text = text[:pos] + inserted + text[pos + rng.randint(0, 1) :]
        texts.add(text)
    decoded = apply(spark, decode_json, texts)
    assert {text: parse_strict_json(value) for text, value in decoded.items()} == {
        text: parse_strict_json(text) for text in texts
    }


def test_ext_info_type_is_detected_only_for_valid_json(spark, source_of):
    json_types = {
        " [] ": "array",
        "{}": "object",
        '"null"': "string",
        "-1e3": "number",
        "1e400": "number",
        "false": "boolean",
        "null": "null",
        "nul": None,
        None: "array",
    }
    source = source_of(
        slot=[slot(i, ext_info=text) for i, text in enumerate(json_types)]
    )
    decoded_df = decode_slot_payloads(spark, source).select("slot_id", "ext_kind")
    assert bag(decoded_df) == bag(enumerate(json_types.values()))


def test_documents_preserve_ext_info_literals_at_any_depth_or_length(spark, source_of):
    unchanged = [
        "[1.0,100.0,1e400,-0]",
        "1" * 43,
        "9" * 1200,
        r'"\ud83d"',
        "[" * 5000 + "]" * 5000,
    ]
    expected = {text: text for text in unchanged} | {
        '\n{"ext_info":\t[1, "a b"]}\r\n': '{"ext_info":[1, "a b"]}',
        r'{"a": 1, "b": {"c": 1, "c": 2.50}, "\u0061": 1.0}': r'{"\u0061":1.0,"b":{"c":2.50}}',
        " null ": '""',
    }
    manual_text = json.dumps([',"ext_info":'])
    slots = [
        slot(i, ext_info=text, manual_text=manual_text)
        for i, text in enumerate(expected)
    ]
    source = source_of(slot=slots, slot_seg=[(i, 1) for i in range(len(slots))])
    rows = policy_documents(spark, source).orderBy("slot_id").collect()
    for row, ext_info in zip(rows, expected.values(), strict=True):
        assert row.document.endswith(f',"ext_info":{ext_info}}}')
        assert (row.key_count, row.txt) == (33, json.loads(manual_text))


def test_field_types_handle_json_rejected_by_spark_parser(spark, source_of):
    texts = [
        "[" * 1500 + "7" + "]" * 1500,
        '{"a":"x","a":%s}' % ("9" * 1200),
        "[[[[[[[7]]]]]]]",
        "[1",
    ]
    source = source_of(slot=[slot(i, ext_info=text) for i, text in enumerate(texts)])
    expected = [("$" + "[]" * depth, "array", 1 + (depth < 7)) for depth in range(1500)]
    expected += [("$" + "[]" * depth, "number", 1) for depth in (7, 1500)]
    expected += [("$", "object", 1), ("$.a", "number", 1)]
    assert bag(
        ext_info_field_types(spark, source).select("path", "json_type", "occurrences")
    ) == bag(expected)


def test_split_ids_does_not_trim_or_deduplicate(spark):
    expected = {None: [], "": [""], "3,3": ["3", "3"], "x,, y,": ["x", "", " y", ""]}
    assert apply(spark, split_ids, expected) == expected


def test_exact_id_parses_only_canonical_integers(spark):
    expected = {"7": 7, "-7": -7, "0": 0} | dict.fromkeys(
        ["07", " 7", "+7", "7.0", "", "9" * 30]
    )
    assert apply(spark, exact_id, expected) == expected
