"""Research copies of the clinical tables without personal data.

Patients get a pseudonym and a date shift, both drawn from HMAC-SHA256 of the id under a secret. Without the secret
neither can be worked out from an id, and no table links the two.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What each copy keeps beside the patient's key: measurements, codes and times, never names, free text or record ids.
RELEASED = {
    "history_records": ("record_date", "department", "diagnosis", "medication"),
    "vital_readings": ("timestamp", "heart_rate", "systolic_bp", "diastolic_bp", "spo2", "temperature",
                       "respiratory_rate", "risk_score"),
    "dispatches": ("age", "gender", "blood_type", "dispatch_time", "arrival_scene_time", "departure_scene_time",
                   "arrival_hospital_time", "triage_level", "consciousness", "gcs_score", "initial_hr", "initial_sbp",
                   "initial_dbp", "initial_spo2", "initial_temp", "initial_rr"),
    "imaging_studies": ("study_date", "modality", "body_part", "view_position", "finding_labels"),
}


def keyed_hash(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text under the secret, as lowercase hex."""
    key = secret.encode("utf-8")
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def released(df: DataFrame, columns: tuple[str, ...], secret: str) -> DataFrame:
    """The table's `columns` under the patient's key, every date and time moved back by the patient's own 1 to 365 days."""
    if not secret:
        raise ValueError("a release needs a secret")
    patient = F.col("patient_id")
    digits = F.substring(keyed_hash(F.concat(F.lit("days:"), patient), secret), 1, 12)
    days = (F.conv(digits, 16, 10).cast("bigint") % 365 + 1).cast("int")

    def kept(name: str) -> Column:
        kind = df.schema[name].dataType
        if isinstance(kind, T.DateType):
            return F.date_sub(F.col(name), F.col("_days")).alias(name)
        if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
            return (F.col(name) - F.make_dt_interval(F.col("_days"))).alias(name)
        return F.col(name)

    keyed = df.withColumn("_days", days).withColumn("patient_key", keyed_hash(F.concat(F.lit("key:"), patient), secret))
    return keyed.select("patient_key", *[kept(c) for c in columns])
