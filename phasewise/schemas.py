"""Schemas of the landed documents and of the warehouse tables.

Document leaves that become text columns are read as VARIANT, so a JSON
object or array sent where text is expected can be told apart from a string.
Leaves that become booleans, integers or dates are read as STRING: Spark then
keeps the literal text of numbers and booleans, which the coercions in
``phasewise.functions`` convert the way the warehouse database would.
"""

from pyspark.sql.types import StructType

_OUTCOME = "STRUCT<measure: STRING, description: STRING, timeFrame: STRING>"
_MESH = "STRUCT<id: STRING, term: STRING>"

# The parts of a study document the warehouse reads.
DOCUMENT_DDL = (
    "protocolSection STRUCT<"
    "identificationModule: STRUCT<nctId: VARIANT, briefTitle: VARIANT, officialTitle: VARIANT,"
    " acronym: VARIANT, orgStudyIdInfo: STRUCT<id: VARIANT>,"
    " organization: STRUCT<fullName: VARIANT, class: VARIANT>>,"
    "statusModule: STRUCT<overallStatus: VARIANT, whyStopped: VARIANT, statusVerifiedDate: VARIANT,"
    " expandedAccessInfo: STRUCT<hasExpandedAccess: STRING>,"
    " startDateStruct: STRUCT<date: STRING, type: VARIANT>,"
    " primaryCompletionDateStruct: STRUCT<date: STRING, type: VARIANT>,"
    " completionDateStruct: STRUCT<date: STRING, type: VARIANT>,"
    " studyFirstSubmitDate: STRING, studyFirstPostDateStruct: STRUCT<date: STRING>,"
    " lastUpdateSubmitDate: STRING, lastUpdatePostDateStruct: STRUCT<date: STRING>>,"
    "sponsorCollaboratorsModule: STRUCT<leadSponsor: STRUCT<name: VARIANT, class: VARIANT>,"
    " responsibleParty: STRUCT<type: VARIANT>,"
    " collaborators: ARRAY<STRUCT<name: STRING, class: STRING>>>,"
    "oversightModule: STRUCT<oversightHasDmc: STRING, isFdaRegulatedDrug: STRING,"
    " isFdaRegulatedDevice: STRING, isUsExport: STRING>,"
    "descriptionModule: STRUCT<briefSummary: VARIANT, detailedDescription: VARIANT>,"
    "conditionsModule: STRUCT<conditions: ARRAY<STRING>>,"
    "designModule: STRUCT<studyType: VARIANT, phases: ARRAY<STRING>,"
    " designInfo: STRUCT<allocation: VARIANT, interventionModel: VARIANT, primaryPurpose: VARIANT,"
    " maskingInfo: STRUCT<masking: VARIANT>>,"
    " enrollmentInfo: STRUCT<count: STRING, type: VARIANT>>,"
    "armsInterventionsModule: STRUCT<interventions: ARRAY<STRUCT<type: STRING, name: STRING,"
    " description: STRING>>>,"
    f"outcomesModule: STRUCT<primaryOutcomes: ARRAY<{_OUTCOME}>, secondaryOutcomes: ARRAY<{_OUTCOME}>,"
    f" otherOutcomes: ARRAY<{_OUTCOME}>>,"
    "eligibilityModule: STRUCT<eligibilityCriteria: VARIANT, healthyVolunteers: STRING, sex: VARIANT,"
    " minimumAge: VARIANT, maximumAge: VARIANT>,"
    "contactsLocationsModule: STRUCT<locations: ARRAY<STRUCT<facility: STRING, status: STRING,"
    " city: STRING, state: STRING, country: STRING, zip: STRING,"
    " geoPoint: STRUCT<lat: STRING, lon: STRING>>>>,"
    "ipdSharingStatementModule: STRUCT<ipdSharing: VARIANT>>,"
    "derivedSection STRUCT<"
    f"conditionBrowseModule: STRUCT<meshes: ARRAY<{_MESH}>, ancestors: ARRAY<{_MESH}>>,"
    f"interventionBrowseModule: STRUCT<meshes: ARRAY<{_MESH}>, ancestors: ARRAY<{_MESH}>>>,"
    "hasResults VARIANT"
)

# Just enough of a document to classify a line and rank versions of a study.
IDENTITY_DDL = (
    "protocolSection STRUCT<identificationModule: STRUCT<nctId: VARIANT>,"
    " statusModule: STRUCT<lastUpdatePostDateStruct: STRUCT<date: STRING>>>"
)

STUDY_COLUMNS_DDL = (
    "nct_id STRING, brief_title STRING, official_title STRING, acronym STRING, org_study_id STRING,"
    " organization_name STRING, organization_class STRING, overall_status STRING, why_stopped STRING,"
    " status_verified_date STRING, has_expanded_access BOOLEAN, start_date DATE, start_date_type STRING,"
    " primary_completion_date DATE, primary_completion_date_type STRING, completion_date DATE,"
    " completion_date_type STRING, study_first_submit_date DATE, study_first_post_date DATE,"
    " last_update_submit_date DATE, last_update_post_date DATE, study_type STRING, allocation STRING,"
    " intervention_model STRING, primary_purpose STRING, masking STRING, enrollment_count INT,"
    " enrollment_type STRING, brief_summary STRING, detailed_description STRING,"
    " eligibility_criteria STRING, healthy_volunteers BOOLEAN, sex STRING, minimum_age STRING,"
    " maximum_age STRING, lead_sponsor_name STRING, lead_sponsor_class STRING,"
    " responsible_party_type STRING, has_dmc BOOLEAN, is_fda_regulated_drug BOOLEAN,"
    " is_fda_regulated_device BOOLEAN, is_us_export BOOLEAN, ipd_sharing STRING, has_results BOOLEAN"
)

STUDIES_DDL = STUDY_COLUMNS_DDL + ", start_end INT, created_at TIMESTAMP, updated_at TIMESTAMP"

CHILD_TABLES_DDL = {
    "study_phases": "nct_id STRING, phase STRING",
    "study_conditions": "nct_id STRING, condition_name STRING",
    "study_interventions": "nct_id STRING, intervention_type STRING, name STRING, description STRING",
    "study_outcomes": "nct_id STRING, outcome_type STRING, measure STRING, description STRING,"
    " time_frame STRING",
    "study_locations": "nct_id STRING, facility STRING, status STRING, city STRING, state STRING,"
    " country STRING, zip STRING, latitude DECIMAL(9,6), longitude DECIMAL(9,6)",
    "study_sponsors": "nct_id STRING, sponsor_type STRING, name STRING, class STRING",
    "condition_mesh_terms": "nct_id STRING, mesh_id STRING, term STRING, is_ancestor BOOLEAN",
    "intervention_mesh_terms": "nct_id STRING, mesh_id STRING, term STRING, is_ancestor BOOLEAN",
}

# Unique keys of the child tables that have one.
CHILD_KEYS = {
    "study_phases": ["nct_id", "phase"],
    "study_conditions": ["nct_id", "condition_name"],
    "study_sponsors": ["nct_id", "sponsor_type", "name"],
}

LEDGER_DDL = "source_key STRING, studies_upserted INT, processed_at TIMESTAMP"

REJECTED_DDL = "source_key STRING, line_no INT, reason STRING, line STRING"

# Outcome of every object key a notification stream has handled.
ARRIVAL_OUTCOMES_DDL = ("object_key STRING, status STRING, reason STRING, studies_upserted INT,"
                        " first_received_at TIMESTAMP")

STATUS_COUNTS_DDL = "label STRING, value BIGINT"

TABLE_DDL = {"studies": STUDIES_DDL, **CHILD_TABLES_DDL, "processed_files": LEDGER_DDL,
             "rejected_lines": REJECTED_DDL, "arrival_outcomes": ARRIVAL_OUTCOMES_DDL,
             "status_counts": STATUS_COUNTS_DDL}

# Data tables in publication order: the parent first, then its children.
DATA_TABLES = ["studies", *CHILD_TABLES_DDL]

# The column whose hash assigns the rows of a table to its partitions; other tables are kept whole.
TABLE_KEYS = {**dict.fromkeys(DATA_TABLES, "nct_id"), "processed_files": "source_key",
              "rejected_lines": "source_key", "arrival_outcomes": "object_key"}


def table_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_DDL[name])
