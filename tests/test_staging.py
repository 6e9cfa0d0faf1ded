"""Recoding rules of the staging models on hand-written rows."""

from __future__ import annotations

import datetime as dt

from carelake.plans import staging
from carelake.sources.schemas import DIAGNOSES, ENCOUNTERS, MEDICATIONS, PATIENTS


def _patients(spark, rows):
    full = [dict({f: None for f in PATIENTS.fieldNames()}, pat_id=f"P{i}", loaded_at=dt.date(2024, 1, 1), **r)
            for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r[f] for f in PATIENTS.fieldNames()) for r in full], PATIENTS)


def test_stage_patients_rules(spark):
    # Made-up patients for the test.
    rows = [
        {"birth_date": dt.datetime(2000, 12, 31), "patient_race": "caucasian", "language_nm": None,
         "marital_status_nm": "Widowed"},
        {"patient_race": "Caucasian", "language_nm": "French", "marital_status_nm": "Windowed"},
        {"patient_race": "asian", "language_nm": "English", "pat_sex": "F"},
        {"patient_race": "black, caucasian", "language_nm": "Deaf (none ASL)", "marital_status_nm": "Married"},
        {"ethnic_group_nm": "Hispanic, Latino or Spanish ethnicity", "patient_race": "black"},
    ]
    out = staging.stage_patients(_patients(spark, rows), dt.date(2024, 1, 1)).orderBy("pat_id").collect()
    assert out[0].age_yrs == 24 and out[0].raceth == "nh white"
    assert out[0].language_primary == "unknown" and out[0].relationship_status == "unknown"
    assert out[0].sex == "unknown" and out[2].sex == "F"
    assert out[1].raceth == "unknown" and out[1].language_primary == "other"
    assert out[1].relationship_status == "single"
    assert out[2].raceth == "nh other" and out[2].language_primary == "english"
    assert out[3].raceth == "nh black" and out[3].language_primary == "american sign language"
    assert out[3].relationship_status == "in a relationship"
    assert out[4].raceth == "hispanic"
    assert out[1].age_yrs is None


def _encounters(spark, rows):
    full = [dict({f: None for f in ENCOUNTERS.fieldNames()}, pat_enc_csn_id=i, **r) for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r[f] for f in ENCOUNTERS.fieldNames()) for r in full], ENCOUNTERS)


def test_stage_encounters_rules(spark):
    # Made-up encounters for the test.
    rows = [
        {"contact_date": dt.datetime(2024, 1, 1), "hosp_admsn_time": dt.datetime(2020, 12, 31, 23, 59, 59),
         "hosp_disch_time": dt.datetime(2021, 1, 1, 0, 0, 1)},
        {"adt_arrival_time": dt.datetime(2020, 1, 1, 8), "enc_type_nm": "TH-Video"},
        {"enc_type_nm": "office visit", "department_name": "magnolia clinic"},
        {"department_name": "MAGNOLIA CLINIC", "product_type_nm": "MEDICAID", "payor_name": "city jail"},
        {"department_name": "watauga family health center", "product_type_nm": "self pay",
         "payor_name": "city jail"},
        {"product_type_nm": "SELF-PAY"},
        {"product_type_nm": "self pay"},
        {"product_type_nm": "WORKER'S COMP"},
    ]
    out = staging.stage_encounters(_encounters(spark, rows)).orderBy("pat_enc_csn_id").collect()
    assert out[0].day_of_week == "Monday"
    assert (out[0].hosp_los_mins, out[0].hosp_los_hrs, out[0].hosp_los_days) == (1, 1, 1)
    assert out[1].left_before_roomed_flag == 1 and out[1].hosp_los_mins is None
    assert out[1].face_to_face_flag == 1 and out[1].telehealth_flag == 1
    assert out[2].face_to_face_flag is None and out[2].telehealth_flag is None
    assert out[2].pcmh_parent == "magnolia" and out[3].pcmh_parent is None
    assert out[4].pcmh_parent == "family health"
    assert out[3].insurance_class == "medicaid" and out[4].insurance_class == "inmate"
    assert out[5].insurance_class == "unknown" and out[6].insurance_class == "self-pay"
    assert out[7].insurance_class == "liability"
    assert out[0].insurance_class == "unknown" and out[0].left_before_roomed_flag is None


def _diagnoses(spark, rows):
    defaults = {"pat_id": "P", "contact_date": dt.datetime(2020, 5, 1)}
    full = [{**{f: None for f in DIAGNOSES.fieldNames()}, **defaults, "pat_enc_csn_id": i, **r}
            for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r[f] for f in DIAGNOSES.fieldNames()) for r in full], DIAGNOSES)


def test_stage_diagnoses_labels(spark):
    # Made-up diagnoses for the test, including a malformed code list.
    rows = [
        {"current_icd10_list": "F10.20, F11.20"},
        {"current_icd10_list": "F15.10", "dx_name": "methamphetamine use"},
        {"current_icd10_list": "F15.10", "dx_name": None},
        {"current_icd10_list": "F19.10", "dx_name": "heroin use"},
        {"current_icd10_list": "T40.1X1A", "dx_name": "heroin poisoning"},
        {"current_icd10_list": "F10.20", "contact_date": None},
        {"current_icd10_list": "T.40.1X1A F11.9"},
    ]
    out = staging.stage_diagnoses(_diagnoses(spark, rows)).collect()
    labels = {}
    for r in out:
        labels.setdefault(r.pat_enc_csn_id, []).append((r.substance_type, r.overdose_yn))
    assert sorted(labels[0]) == [("alcohol", "n"), ("opioid", "n")]
    assert labels[1] == [("methamphetamine", "n")]
    assert 2 not in labels
    assert labels[3] == [("opioid", "n")]
    assert labels[4] == [("opioid", "n")]
    assert 5 not in labels
    assert labels[6] == [("opioid", "y")]


def test_stage_medication_orders_drops_canceled_and_null(spark):
    rows = [("P", 1, None, None, None, None, None, s, None, "N07BC51", None, dt.date(2024, 1, 1))
            for s in ("Canceled", None, "Sent", "canceled")]
    out = staging.stage_medication_orders(spark.createDataFrame(rows, MEDICATIONS)).collect()
    assert sorted(r.order_status_nm for r in out) == ["Sent", "canceled"]
    assert len(out[0]) == 11


def test_overdose_fragment_is_a_parameter(spark):
    # Made-up diagnosis for the test.
    df = _diagnoses(spark, [{"current_icd10_list": "T40.1X1A", "dx_name": "heroin poisoning"}])
    assert [r.overdose_yn for r in staging.stage_diagnoses(df).collect()] == ["n"]
    assert [r.overdose_yn for r in staging.stage_diagnoses(df, overdose_fragment="T40").collect()] == ["y"]
