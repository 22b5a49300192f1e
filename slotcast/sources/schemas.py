"""Declared schemas for the twelve source tables. Codes, flags and timestamps are strings."""

from __future__ import annotations

from pyspark.sql.types import (
    CharType,
    DataType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "slot": _build_schema(
        slot_id=_LONG,
        slot_idx=_INT,
        start_dt=_TEXT,
        end_dt=_TEXT,
        exposure_id=_TEXT,
        nudge_id=_TEXT,
        suggest_id=_LONG,
        icon_id=_TEXT,
        set_slot_cnt=_INT,
        service_id=_TEXT,
        text_id=_LONG,
        manual_text=_TEXT,
        ext_info=_TEXT,
        once_yn=_TEXT,
        all_stb_mdl_yn=_TEXT,
        apply_user_id=_TEXT,
        apply_dt=_TEXT,
        file_name=_TEXT,
        file_saved_name=_TEXT,
    ),
    "slot_seg": _build_schema(slot_id=_LONG, seg_id=_LONG),
    "slot_stb_model": _build_schema(slot_id=_LONG, stb_type=_TEXT),
    "seg": _build_schema(seg_id=_LONG, seg_name=_TEXT, del_yn=_TEXT, use_yn=_TEXT),
    "nudge_text": _build_schema(text_id=_LONG, front_text=_TEXT, back_text=_TEXT),
    "stb_info": _build_schema(
        stb_id=_TEXT,
        seg_ids=_TEXT,
        exclude_menu_ids=_TEXT,
        exclude_all_yn=_TEXT,
        seq=_LONG,
    ),
    "stb_model": _build_schema(stb_type=_TEXT, model=_TEXT),
    "exposure": _build_schema(
        exposure_id=_TEXT, menu_id=_TEXT, floating_yn=_TEXT, btn_type=_TEXT
    ),
    "exposure_slot_attr": _build_schema(
        exposure_id=_TEXT,
        nudge_id=_TEXT,
        try_cnt=_INT,
        time_cnt=_INT,
        show_time=_INT,
        roll_time=_INT,
    ),
    "nudge": _build_schema(nudge_id=_TEXT, nudge_type=_TEXT),
    "suggest": _build_schema(suggest_id=_LONG, type=_TEXT),
    "system_setting": _build_schema(name=_TEXT, value=_TEXT),
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source table or has an incompatible type."""


def _get_type_family(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale == 0
    ):
        return "integer"
    if isinstance(data_type, StringType | VarcharType | CharType):
        return "text"
    return data_type.simpleString()


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaMismatch`` if a declared column is missing or has an incompatible type.

    Extra columns and different type widths are allowed.
    """
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif _get_type_family(actual_type) != _get_type_family(field.dataType):
            expected = field.dataType.simpleString()
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {expected}"
            )
    if errors:
        raise SchemaMismatch(f"table {table}: " + "; ".join(errors))
