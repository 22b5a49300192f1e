"""Formatting of the message text, labels and URLs displayed on devices."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats expected by devices, which insert the highlighted text between the front and back parts.
FRONT_HTML_TEMPLATE = (
    '<span style="color:{base}">{text}</span><span style="color:{accent}"><b>'
)
BACK_HTML_TEMPLATE = '</b></span><span style="color:{base}">{text}</span>'
SEGMENT_LABEL = "seg_{seg_id}_{seg_name}"
IMAGE_URL = "/nudge/{file}"

# Colour placeholders that editors use in manual text.
ACCENT_TOKEN = "ㅴacc_colorㅴ"
BASE_TOKEN = "ㅴbase_colorㅴ"
# Matches unresolved placeholders: a short delimited name, or a lone delimiter and the next word.
ANY_TOKEN = r"ㅴ(?:[^ㅴ\"'<>]{0,40}ㅴ|[A-Za-z0-9_-]*)"


def format_template(template: str, **values: Column) -> Column:
    """Substitute the ``{name}`` fields in ``template``. Null if any referenced value is null."""
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if field:
            parts.append(values[field].cast("string"))
    return F.concat(*parts)


def segment_label(seg_id: Column, seg_name: Column) -> Column:
    """Build the label that devices use to identify a segment."""
    return format_template(SEGMENT_LABEL, seg_id=seg_id, seg_name=seg_name)


def image_url(filename: Column) -> Column:
    """Build the URL from which devices fetch a stored image."""
    return format_template(IMAGE_URL, file=filename)


def render_template_parts(
    front: Column, back: Column, base_color: Column, accent_color: Column
) -> Column:
    """Render the front and back HTML as an array. A part is null if any of its inputs is null."""
    return F.array(
        format_template(
            FRONT_HTML_TEMPLATE, text=front, base=base_color, accent=accent_color
        ),
        format_template(BACK_HTML_TEMPLATE, text=back, base=base_color),
    )


def manual_text(text: Column, base_color: Column, accent_color: Column) -> Column:
    """Replace the colour placeholders in manual text, accent first and then base."""
    return F.replace(
        F.replace(text, F.lit(ACCENT_TOKEN), accent_color),
        F.lit(BASE_TOKEN),
        base_color,
    )
