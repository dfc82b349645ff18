"""Input table schemas and column groups shared across analyses."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

WELL = "well_info_id"
MODE_KEY = (WELL, "phase_mode")
SECTION_KEY = (WELL, "hole_section")

CHANNELS = ("rop", "diff_press", "pressure", "pump_rate", "ctor", "wt_on_bit", "rotary")
SENSORS = ("hole_depth", *CHANNELS)
READINGS = (*SENSORS, "rsup", "rsub")

# Sort key for a well's samples: timestamp first, then the other columns as tie-breakers (nulls first).
SAMPLE_ORDER = ("timepoint", *READINGS, "loaded_at")

# Hole section names used in the operations records, in drilling order.
HOLE_SECTIONS = ("SURFACE", "INTERMEDIATE", "CURVE", "LATERAL")

# Run record metrics: document key -> output column name.
METRIC_COLUMNS = {
    "footageDrilled": "footage_drilled",
    "avgRop": "avg_rop",
    "rotatingROP": "rotating_rop",
    "slidingROP": "sliding_rop",
    "effectiveROP": "effective_rop",
    "slidePercentage": "slide_percentage",
}

# Sections that each metric is broken down by: document key -> output column prefix.
METRIC_SECTIONS = {
    "all": "overall",
    "surface": "surface",
    "intermediate": "intermediate",
    "curve": "curve",
    "lateral": "lateral",
}

_TEXT = StringType()
_ID = LongType()
_NUMBER = DoubleType()
_TIME = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


METRIC_SCHEMA = _struct(section=_struct(**dict.fromkeys(METRIC_SECTIONS, _NUMBER)))
RUN_RECORD_SCHEMA = _struct(
    _id=_TEXT,
    name=_TEXT,
    mdStart=_NUMBER,
    mdEnd=_NUMBER,
    sections=ArrayType(_TEXT),
    **dict.fromkeys(METRIC_COLUMNS, METRIC_SCHEMA),
)

TABLE_SCHEMAS = {
    "traces": _struct(
        well_info_id=_ID,
        timepoint=_TIME,
        **dict.fromkeys(READINGS, _NUMBER),
        loaded_at=_TIME,
    ),
    "well_info": _struct(
        well_info_id=_ID, api=_TEXT, well_name=_TEXT, spud=_TIME, rig_release=_TIME
    ),
    "well_header": _struct(idwell=_TEXT, wellname=_TEXT, wellida=_TEXT),
    "well_job": _struct(idrec=_TEXT, idwell=_TEXT, jobtyp=_TEXT),
    "job_phase": _struct(
        idrecparent=_TEXT,
        code1=_TEXT,
        code2=_TEXT,
        code3=_TEXT,
        dttmstartactual=_TIME,
        dttmendactual=_TIME,
    ),
    "wellbore": _struct(well_uid=_TEXT, well_name=_TEXT, updated_at=_TIME),
    "bha": _struct(bha_id=_TEXT, well_uid=_TEXT, hole_size=_NUMBER),
    "bha_docs": _struct(uid=_TEXT, bha=ArrayType(RUN_RECORD_SCHEMA)),
    "bha_doc_changes": _struct(
        change_id=_ID, changed_at=_TIME, uid=_TEXT, change_type=_TEXT, doc_json=_TEXT
    ),
}
