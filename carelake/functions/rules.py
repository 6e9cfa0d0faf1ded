"""Recoding rules for the registry's free-text codes.

Each rule list is data, passed as a parameter with the defaults below, so
that a site can replace a list without touching the code.  All matching is
case-sensitive and "contains" is a plain substring test, as the registry's
own definitions are.  A NULL input never matches a rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.scalar import col, contains, first_match, flag

# --- encounter visit types ----------------------------------------------------

#: Encounter types counted as face-to-face visits (telehealth types included).
FACE_TO_FACE_TYPES = (
    "Initial consult", "Anti-coag visit", "Procedure visit", "Office Visit", "Routine Prenatal",
    "Initial Prenatal", "Postpartum Visit", "Walk-In", "Nurse Only", "Social Work",
    "Surgical Consult", "Clinical Support", "Pre-OP Evaluation", "Hospital Encounter",
    "Appointment", "TH-Phone", "TH-Video", "Telemedicine", "SBIRT",
)

#: Encounter types delivered by telehealth.
TELEHEALTH_TYPES = ("TH-Phone", "TH-Video", "Telemedicine")


def left_before_roomed_flag(arrival: str | Column = "adt_arrival_time",
                            admission: str | Column = "hosp_admsn_time") -> Column:
    """1 when the patient arrived but was never admitted, else NULL."""
    return flag(col(arrival).isNotNull() & col(admission).isNull())


def face_to_face_flag(enc_type: str | Column = "enc_type_nm",
                      types: tuple[str, ...] = FACE_TO_FACE_TYPES) -> Column:
    """1 for face-to-face encounter types (exact match), else NULL."""
    return flag(col(enc_type).isin(*types))


def telehealth_flag(enc_type: str | Column = "enc_type_nm",
                    types: tuple[str, ...] = TELEHEALTH_TYPES) -> Column:
    """1 for telehealth encounter types (exact match), else NULL."""
    return flag(col(enc_type).isin(*types))


# --- parent primary-care clinic -----------------------------------------------

#: (department-name fragment, parent clinic label), first match wins.
PARENT_CLINIC_RULES = (
    ("diamond hill", "diamond hill"),
    ("family health", "family health"),
    ("legacy health", "legacy health"),
    ("magnolia", "magnolia"),
    ("northeast", "northeast"),
    ("northwest", "northwest"),
    ("polytechnic", "polytechnic"),
    ("south campus", "south campus"),
    ("southeast", "southeast"),
    ("stop six", "stop six"),
    ("true worth", "true worth"),
    ("viola m pitts", "viola pitts"),
    ("watauga", "watauga"),
)


def parent_clinic(department: str | Column = "department_name",
                  rules: tuple[tuple[str, str], ...] = PARENT_CLINIC_RULES,
                  ignore_case: bool = False) -> Column:
    """Parent clinic of a department by the first name fragment it contains.

    Matching is case-sensitive by default, so upper-case department names
    map to NULL; ``ignore_case`` matches them too.
    """
    return first_match([(contains(department, frag, ignore_case), label) for frag, label in rules])


# --- insurance class ----------------------------------------------------------

#: (exact product types, insurance class), tried in order.
INSURANCE_PRODUCT_RULES = (
    (("COMMERCIAL", "NON-CONTRACTED COMMERCIAL"), "commercial"),
    (("MEDICARE", "MANAGED MEDICARE"), "medicare"),
    (("MEDICAID", "MANAGED MEDICAID"), "medicaid"),
    (("CHARITY",), "hospital-based medical assistance"),
    (("GRANTS",), "grants"),
    (("GOVERNMENT OTHER",), "other"),
    (("LIABILITY", "WORKER'S COMP"), "liability"),
)
#: After the product rules: inmate coverage by product or by payor fragment.
INMATE_PRODUCTS = ("COUNTY INMATE",)
INMATE_PAYOR_FRAGMENTS = ("jail", "inmate")
#: Then self-pay by product fragment; anything else is 'unknown'.
SELF_PAY_FRAGMENT = "self"


def insurance_class(product: str | Column = "product_type_nm",
                    payor: str | Column = "payor_name", ignore_case: bool = False) -> Column:
    """Insurance class by ordered rules: exact products, then inmate, then self-pay.

    Product names are compared exactly; the payor and self-pay fragments are
    case-sensitive unless ``ignore_case``.
    """
    rules = [(col(product).isin(*values), label) for values, label in INSURANCE_PRODUCT_RULES]
    inmate = col(product).isin(*INMATE_PRODUCTS)
    for frag in INMATE_PAYOR_FRAGMENTS:
        inmate = inmate | contains(payor, frag, ignore_case)
    rules.append((inmate, "inmate"))
    rules.append((contains(product, SELF_PAY_FRAGMENT, ignore_case), "self-pay"))
    return first_match(rules, "unknown")


# --- patient demographics -----------------------------------------------------

HISPANIC_ETHNICITY = "Hispanic, Latino or Spanish ethnicity"


def race_ethnicity(ethnicity: str | Column = "ethnic_group_nm",
                   race: str | Column = "patient_race") -> Column:
    """Race and ethnicity class, first rule that holds.

    The 'nh other' test uses *starts with* 'asian' because 'caucasian'
    contains 'asian'.
    """
    r = col(race)
    return first_match([
        (col(ethnicity) == F.lit(HISPANIC_ETHNICITY), "hispanic"),
        (contains(r, "black"), "nh black"),
        (r.startswith("asian") | contains(r, "indian") | contains(r, "hawaiian") | contains(r, "other"),
         "nh other"),
        (contains(r, "caucasian"), "nh white"),
    ], "unknown")


#: Exact language names and their class; NULL is 'unknown', unlisted 'other'.
LANGUAGE_RULES = (
    (("English",), "english"),
    (("Spanish",), "spanish"),
    (("American Sign Language", "Deaf (none ASL)"), "american sign language"),
    (("Unknown",), "unknown"),
)


def primary_language(language: str | Column = "language_nm") -> Column:
    """Language class: listed names, NULL as unknown, anything else other."""
    c = col(language)
    rules = [(c.isNull(), "unknown")] + [(c.isin(*values), label) for values, label in LANGUAGE_RULES]
    return first_match(rules, "other")


#: Exact marital statuses and their class; NULL and unlisted are 'unknown'.
#: 'Windowed' is kept as the registry spells it, so 'Widowed' is 'unknown'.
RELATIONSHIP_RULES = (
    (("Divorced", "Legally Separated", "Single", "Windowed"), "single"),
    (("Common Law", "Life Partner", "Married", "Significant Other"), "in a relationship"),
    (("Other",), "other"),
)


def relationship_status(status: str | Column = "marital_status_nm") -> Column:
    """Relationship class from the exact marital status; NULL and unlisted are unknown."""
    return first_match([(col(status).isin(*values), label) for values, label in RELATIONSHIP_RULES],
                       "unknown")


def collapse_race_flags(white: str | Column = "white_flag",
                        black: str | Column = "african_american_flag",
                        other: str | Column = "other_flag",
                        hispanic: str | Column = "hispanic_flag") -> Column:
    """Visit-file race class from four 0/1 flags; white has the highest priority.

    This file's priority (Hispanic last) and label case differ from
    ``race_ethnicity``; the two are kept apart on purpose.
    """
    return first_match([
        (col(white) == 1, "NH White"),
        (col(black) == 1, "NH Black"),
        (col(other) == 1, "NH Other"),
        (col(hispanic) == 1, "Hispanic"),
    ], "Unknown")


# --- diagnosis substance labels ----------------------------------------------

#: Words in a diagnosis name that mark an opioid diagnosis.
OPIOID_WORDS = ("opiate", "opioid", "methadone", "heroin", "fentanyl")
#: Name fragment that marks methamphetamine use, whatever the code.
METHAMPHETAMINE_FRAGMENT = "methamp"
#: Code fragment that marks an overdose.
OVERDOSE_FRAGMENT = "T."

#: Output labels in their fixed order, with the ICD-10 code fragment each tests.
SUBSTANCE_CODES = (
    ("alcohol", "F10"),
    ("opioid", "F11"),
    ("cannabis", "F12"),
    ("sedative", "F13"),
    ("cocaine", "F14"),
    ("other_stimulant", "F15"),
    ("methamphetamine", None),
    ("hallucinogen", "F16"),
    ("nicotine", "F17"),
    ("inhalant", "F18"),
    ("other_psychoactive", "F19"),
)


def substance_conditions(codes: str | Column = "current_icd10_list",
                         name: str | Column = "dx_name") -> list[tuple[str, Column]]:
    """One (label, condition) pair per substance label; labels are independent.

    'lacks' tests are ``NOT contains``, which is NULL (no match) for a NULL name.
    """
    n = col(name)
    opioid_word = None
    for w in OPIOID_WORDS:
        opioid_word = contains(n, w) if opioid_word is None else (opioid_word | contains(n, w))
    meth = contains(n, METHAMPHETAMINE_FRAGMENT)
    out: list[tuple[str, Column]] = []
    for label, code in SUBSTANCE_CODES:
        has_code = contains(codes, code) if code else None
        if label == "opioid":
            cond = has_code | opioid_word
        elif label == "other_stimulant":
            cond = has_code & ~meth
        elif label == "methamphetamine":
            cond = meth
        elif label == "other_psychoactive":
            cond = has_code & ~meth & ~opioid_word
        else:
            cond = has_code
        out.append((label, cond))
    return out


def substance_labels(codes: str | Column = "current_icd10_list",
                     name: str | Column = "dx_name") -> Column:
    """Array with one slot per substance label: the label when the row matches it, else NULL.

    Exploding it and dropping the NULLs gives one row per matching label,
    all inside generated code.
    """
    return F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(label))
                     for label, cond in substance_conditions(codes, name)])


def overdose_yn(codes: str | Column = "current_icd10_list", fragment: str = OVERDOSE_FRAGMENT) -> Column:
    """'y' when the code list contains ``fragment``, else 'n'.

    The default fragment is a literal 'T.', so a code written without the dot
    after the letter (such as 'T40.1X1A') does not count; pass another
    fragment, such as 'T40', to flag those.
    """
    return F.when(contains(codes, fragment), F.lit("y")).otherwise(F.lit("n"))
