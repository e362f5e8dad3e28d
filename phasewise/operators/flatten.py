"""Study documents to the 44 study columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phasewise.functions.coerce import db_boolean, db_integer, json_scalar_text
from phasewise.functions.dates import registry_date
from phasewise.functions.text import strip_to_null

# Columns read from the document: (name, module path under protocolSection, kind).
# Kinds: text (kept exactly), date (normalised), bool and int (database
# coercion), stripped (text stripped, empty to NULL).
_FIELDS = [
    ("brief_title", "identificationModule.briefTitle", "text"),
    ("official_title", "identificationModule.officialTitle", "text"),
    ("acronym", "identificationModule.acronym", "text"),
    ("org_study_id", "identificationModule.orgStudyIdInfo.id", "text"),
    ("organization_name", "identificationModule.organization.fullName", "text"),
    ("organization_class", "identificationModule.organization.class", "text"),
    ("overall_status", "statusModule.overallStatus", "text"),
    ("why_stopped", "statusModule.whyStopped", "text"),
    ("status_verified_date", "statusModule.statusVerifiedDate", "text"),
    ("has_expanded_access", "statusModule.expandedAccessInfo.hasExpandedAccess", "bool"),
    ("start_date", "statusModule.startDateStruct.date", "date"),
    ("start_date_type", "statusModule.startDateStruct.type", "text"),
    ("primary_completion_date", "statusModule.primaryCompletionDateStruct.date", "date"),
    ("primary_completion_date_type", "statusModule.primaryCompletionDateStruct.type", "text"),
    ("completion_date", "statusModule.completionDateStruct.date", "date"),
    ("completion_date_type", "statusModule.completionDateStruct.type", "text"),
    ("study_first_submit_date", "statusModule.studyFirstSubmitDate", "date"),
    ("study_first_post_date", "statusModule.studyFirstPostDateStruct.date", "date"),
    ("last_update_submit_date", "statusModule.lastUpdateSubmitDate", "date"),
    ("last_update_post_date", "statusModule.lastUpdatePostDateStruct.date", "date"),
    ("study_type", "designModule.studyType", "text"),
    ("allocation", "designModule.designInfo.allocation", "text"),
    ("intervention_model", "designModule.designInfo.interventionModel", "text"),
    ("primary_purpose", "designModule.designInfo.primaryPurpose", "text"),
    ("masking", "designModule.designInfo.maskingInfo.masking", "text"),
    ("enrollment_count", "designModule.enrollmentInfo.count", "int"),
    ("enrollment_type", "designModule.enrollmentInfo.type", "text"),
    ("brief_summary", "descriptionModule.briefSummary", "stripped"),
    ("detailed_description", "descriptionModule.detailedDescription", "stripped"),
    ("eligibility_criteria", "eligibilityModule.eligibilityCriteria", "stripped"),
    ("healthy_volunteers", "eligibilityModule.healthyVolunteers", "bool"),
    ("sex", "eligibilityModule.sex", "text"),
    ("minimum_age", "eligibilityModule.minimumAge", "text"),
    ("maximum_age", "eligibilityModule.maximumAge", "text"),
    ("lead_sponsor_name", "sponsorCollaboratorsModule.leadSponsor.name", "text"),
    ("lead_sponsor_class", "sponsorCollaboratorsModule.leadSponsor.class", "text"),
    ("responsible_party_type", "sponsorCollaboratorsModule.responsibleParty.type", "text"),
    ("has_dmc", "oversightModule.oversightHasDmc", "bool"),
    ("is_fda_regulated_drug", "oversightModule.isFdaRegulatedDrug", "bool"),
    ("is_fda_regulated_device", "oversightModule.isFdaRegulatedDevice", "bool"),
    ("is_us_export", "oversightModule.isUsExport", "bool"),
    ("ipd_sharing", "ipdSharingStatementModule.ipdSharing", "text"),
]

DATE_COLUMNS = [name for name, _, kind in _FIELDS if kind == "date"]
STRIPPED_COLUMNS = [name for name, _, kind in _FIELDS if kind == "stripped"]


def _leaf(doc: Column, path: str) -> Column:
    c = doc.getField("protocolSection")
    for part in path.split("."):
        c = c.getField(part)
    return c


def _convert(leaf: Column, kind: str) -> Column:
    if kind == "text":
        return json_scalar_text(leaf)
    if kind == "stripped":
        return strip_to_null(json_scalar_text(leaf))
    if kind == "date":
        return registry_date(leaf)
    if kind == "bool":
        return db_boolean(leaf)
    return db_integer(leaf)


def has_results(doc: Column) -> Column:
    """``hasResults``: an absent key is false, an explicit null stays NULL."""
    v = doc.getField("hasResults")
    return (
        F.when(v.isNull(), F.lit(False))
        .when(F.is_variant_null(v), F.lit(None).cast("boolean"))
        .otherwise(db_boolean(F.try_variant_get(v, "$", "string")))
    )


def study_columns(doc: Column) -> list[Column]:
    """The 43 study columns after ``nct_id``, from a parsed document."""
    cols = [_convert(_leaf(doc, path), kind).alias(name) for name, path, kind in _FIELDS]
    return cols + [has_results(doc).alias("has_results")]


def date_columns(doc: Column) -> list[Column]:
    return [registry_date(_leaf(doc, path)).alias(name) for name, path, kind in _FIELDS
            if kind == "date"]


def text_columns(doc: Column) -> list[Column]:
    return [strip_to_null(json_scalar_text(_leaf(doc, path))).alias(name)
            for name, path, kind in _FIELDS if kind == "stripped"]


def study_duration(start: Column, completion: Column) -> Column:
    """Days from start to completion; NULL when either is unknown, may be negative."""
    return F.datediff(completion, start)
