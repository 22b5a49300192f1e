"""A small synthetic test dataset with edge cases and hot keys."""

from __future__ import annotations

from random import Random

from tests.support import DEFAULT_ROWS

LEAST, GREATEST = -(2**63), 2**63 - 1

DAYS = [
    "20231231",
    "20240101",
    "20240113",
    "20240114",
    "20240115",
    "20240116",
    "20240131",
]
CLOCKS = [
    "000000",
    "000001",
    "115959",
    "120000",
    "120001",
    "180000",
    "203000",
    "235959",
]
# 02:30 on 10 March 2024 falls in the DST gap of the test session's time zone.
EDGE_CASE_TIMES = [
    "99991231235959",
    "00010102000000",
    "19691231235959",
    "20240310023000",
    "20240229120000",
]
MALFORMED_TIMES = [
    None,
    "",
    "20240115",
    "2024-01-15 08:00:00",
    "20240115240000",
    "20240115086000",
    "20240230000000",
    "00000000000000",
    "20240115080000\n",
    " 20240115080000",
    "２０２４０１１５０８００００",
]

# Valid payloads of every shape, plus deliberately malformed ones.
MANUAL_TEXTS = [
    '["ㅴbase_colorㅴ a", "ㅴacc_colorㅴㅴacc_colorㅴ"]',
    "['안녕', \"it's\", 'say \"hi\"', 'it\\'s',]",
    ' [ "tab\\t\\u00e9\\\\", "a,]" ]\n',
    '["ㅴBase_Colorㅴ 😀"]',
    '[""]',
    "[]",
    "[,]",
    '["a",null]',
    '["a",7]',
    '["a"] draft',
    '["a" "b"]',
    '["cut',
    '["bad \\x41"]',
    "prose",
    "",
    None,
]
EXT_INFOS = [
    None,
    None,
    "null",
    "0",
    "true",
    '"none"',
    "{}",
    ' [\n {"a": 1, "b": [null, "x", [1.5]]} ]\n',
    '{"a":1,"a":{"b":null}}',
    '{"a.b":"1","a":{"b":1},"":[],"\\u00e9":false}',
    '[[[[[[[[[[{"deep":[1,"2"]}]]]]]]]]]]',
    "",
    "[1];",
    "1,2",
    "[1,]",
    "NaN",
    "{'a':1}",
    '{"a":1',
]

SEGMENT_IDS = [-7, 0, *range(1, 30), GREATEST]


def generate_edge_case_rows(
    seed: int = 1, num_slots: int = 300, num_reports: int = 900
) -> dict[str, list]:
    """Generate skewed source rows, keyed by table name.

    One hot slot, segment, template and device each account for about a third of the related rows.
    """
    rng = Random(seed)
    choice = rng.choice

    def skewed_choice(hot_key, other_keys):
        return hot_key if rng.random() < 1 / 3 else choice(other_keys)

    def random_timestamp():
        if rng.random() < 0.15:
            return choice(MALFORMED_TIMES + EDGE_CASE_TIMES)
        return choice(DAYS) + choice(CLOCKS)

    def random_slot_fields():
        start, end = sorted(
            [random_timestamp(), random_timestamp()], key=lambda ts: ts or "~"
        )
        return {
            "slot_idx": choice([1, 1, 2, -1, 2**31 - 1, None]),
            "start_dt": choice([start] * 9 + [random_timestamp()]),
            "end_dt": choice([end] * 5 + [None]),
            "exposure_id": skewed_choice(
                "3", ["1", "2", "4", "5", "6", "7", "99", "", " 1", None]
            ),
            "nudge_id": choice(["1", "2", "14", "14", "14 ", "", None]),
            "suggest_id": choice([1, 2, 99, None]),
            "icon_id": choice(["ic", "", None]),
            "set_slot_cnt": choice([0, 3, None]),
            "service_id": skewed_choice("7", ["8", "", None]),
            "text_id": skewed_choice(1, [None, None, None, 2, 3, 3, 4, 99]),
            "manual_text": choice(MANUAL_TEXTS),
            "ext_info": choice(EXT_INFOS[:11] * 2 + EXT_INFOS),
            "once_yn": choice(["Y", "n", None]),
            "all_stb_mdl_yn": choice(["Y", "N", None]),
            "file_name": choice(["a.png", None]),
            "file_saved_name": choice(
                ["a.png", "A.png", "", None, f"{rng.random()}.png"]
            ),
        }

    def random_segment_list():
        edge_case_items = ["", " 2", "02", "+2", "2.0", "x", "999", "9" * 30]
        items = [
            skewed_choice(1, SEGMENT_IDS + edge_case_items)
            for _ in range(choice([0, 1, 2, 3, 5, 40]))
        ]
        # Segments 20 to 23 are exact or near duplicates of each other.
        items = [item for item in items if item not in (20, 21, 22, 23)]
        items += choice([[]] * 6 + [[20, 21, 22, 23]] * 2 + [[20, 21, 22], [22, 23]])
        return choice([",".join(map(str, items))] * 9 + [None])

    slot_ids = [LEAST, GREATEST, *range(-40, num_slots - 42)]
    stb_types = ["G0", "G0", "G1", "G2", "g0", "G0 ", "retired", "", None]
    slot, slot_seg, slot_stb_model = [], [], []
    for index, slot_id in enumerate(slot_ids):
        if index == 0 or rng.random() > 0.15:
            slot_fields = random_slot_fields()
        if index == 0 or rng.random() > 0.5:
            segments = [
                skewed_choice(1, [*SEGMENT_IDS, 999, None])
                for _ in range(choice([0, 1, 2, 4]))
            ]
            target_stb_types = [choice(stb_types) for _ in range(choice([0, 1, 3]))]
        audit_fields = {
            "apply_user_id": choice(["kim", "lee", None]),
            "apply_dt": random_timestamp(),
        }
        slot.append({"slot_id": slot_id, **slot_fields, **audit_fields})
        slot_seg += [
            (slot_id, seg_id) for seg_id in segments + segments[: choice([0, 1])]
        ]
        slot_stb_model += [(slot_id, stb_type) for stb_type in target_stb_types]
    slot[2].update(
        start_dt="20240110000000", end_dt="20240120000000", text_id=1, ext_info=None
    )
    slot_seg += [
        (slot_ids[2], choice(SEGMENT_IDS[:20])) for _ in range(len(slot_seg) // 2)
    ]

    device_ids = [f"d{i}" for i in range(num_reports // 4)]
    device_ids += ["D1", "d1 ", "", 'q"\n\\', None]
    menus = [None, None, "", "menu001", "menu003,menu003"]
    menus += [" menu003,MENU001", "menu003,menu009,menu001"]
    opt_outs = ["Y", "N", "N", "y", "", None]
    stb_info = [
        (
            skewed_choice("factory", device_ids),
            random_segment_list(),
            choice(menus),
            choice(opt_outs),
            seq,
        )
        for seq in [LEAST, GREATEST, *rng.sample(range(-5000, 5000), num_reports)]
    ]
    flags = [("N", "Y")] * 20 + [
        ("Y", "Y"),
        ("N", "N"),
        (None, "Y"),
        ("N", "y"),
        ("N ", "Y"),
    ]
    return {
        "slot": slot,
        "slot_seg": [*slot_seg, (None, 1), (9999, 1), (None, None)],
        "slot_stb_model": [*slot_stb_model, (None, "G0"), (9999, "G1")],
        "seg": [
            (
                seg_id,
                choice(["a", "", " 가 ", None]),
                *(flags[0] if seg_id == 1 else choice(flags)),
            )
            for seg_id in SEGMENT_IDS
        ],
        "nudge_text": [
            *DEFAULT_ROWS["nudge_text"],
            (3, 'q"\\ <b>\n\t😀', "ㅴacc_colorㅴ /"),
            (4, "", ""),
        ],
        "stb_info": stb_info + rng.sample(stb_info, num_reports // 10),
        "stb_model": [
            *DEFAULT_ROWS["stb_model"],
            ("G1", "m3"),
            ("G2", "m1"),
            ("G2", None),
            ("G2", ""),
            (None, "m9"),
        ],
    }
