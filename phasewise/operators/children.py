"""The eight child tables, unnested from each current study's document.

Every child row of a study comes from one document, so all unnesting is a
per-row array operation: no shuffle.  Missing or empty arrays give no rows
(plain ``inline``/``explode``, never the outer forms).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phasewise.functions.coerce import json_scalar_text


def _ps(doc: Column, *path: str) -> Column:
    c = doc.getField("protocolSection")
    for p in path:
        c = c.getField(p)
    return c


def _non_empty_distinct(values: Column) -> Column:
    return F.array_distinct(F.filter(values, lambda x: x.isNotNull() & (x != "")))


def study_phases(docs: DataFrame) -> DataFrame:
    phases = _ps(F.col("doc"), "designModule", "phases")
    return docs.select("nct_id", F.explode(_non_empty_distinct(phases)).alias("phase"))


def study_conditions(docs: DataFrame) -> DataFrame:
    conditions = _ps(F.col("doc"), "conditionsModule", "conditions")
    return docs.select("nct_id", F.explode(_non_empty_distinct(conditions)).alias("condition_name"))


def study_interventions(docs: DataFrame) -> DataFrame:
    items = F.transform(
        _ps(F.col("doc"), "armsInterventionsModule", "interventions"),
        lambda i: F.struct(i.getField("type").alias("intervention_type"),
                           i.getField("name").alias("name"),
                           i.getField("description").alias("description")),
    )
    return docs.select("nct_id", F.inline(items))


def _tagged(items: Column, tag: Column, fields: list[tuple[str, str]], tag_name: str) -> Column:
    return F.transform(
        F.coalesce(items, F.array()),
        lambda x: F.struct(tag.alias(tag_name), *[x.getField(src).alias(dst) for src, dst in fields]),
    )


def study_outcomes(docs: DataFrame) -> DataFrame:
    module = _ps(F.col("doc"), "outcomesModule")
    fields = [("measure", "measure"), ("description", "description"), ("timeFrame", "time_frame")]
    stacked = F.concat(
        _tagged(module.getField("primaryOutcomes"), F.lit("primary"), fields, "outcome_type"),
        _tagged(module.getField("secondaryOutcomes"), F.lit("secondary"), fields, "outcome_type"),
        _tagged(module.getField("otherOutcomes"), F.lit("other"), fields, "outcome_type"),
    )
    return docs.select("nct_id", F.inline(stacked))


def coordinate(text: Column) -> Column:
    """A coordinate (number or numeric text) rounded half away from zero to six places."""
    exact = F.trim(text).try_cast("decimal(38,18)")
    return F.round(exact, 6).try_cast("decimal(9,6)")


def study_locations(docs: DataFrame) -> DataFrame:
    sites = F.transform(
        _ps(F.col("doc"), "contactsLocationsModule", "locations"),
        lambda s: F.struct(
            *[s.getField(f).alias(f) for f in ("facility", "status", "city", "state", "country", "zip")],
            coordinate(s.getField("geoPoint").getField("lat")).alias("latitude"),
            coordinate(s.getField("geoPoint").getField("lon")).alias("longitude"),
        ),
    )
    return docs.select("nct_id", F.inline(sites))


def study_sponsors(docs: DataFrame) -> DataFrame:
    """Lead sponsor, then collaborators in list order; nameless entries dropped;
    the first entry per (role, name) wins, all within the document."""
    module = _ps(F.col("doc"), "sponsorCollaboratorsModule")
    lead = module.getField("leadSponsor")
    entries = F.concat(
        F.array(F.struct(F.lit("lead").alias("sponsor_type"),
                         json_scalar_text(lead.getField("name")).alias("name"),
                         json_scalar_text(lead.getField("class")).alias("class"))),
        F.transform(
            F.coalesce(module.getField("collaborators"), F.array()),
            lambda c: F.struct(F.lit("collaborator").alias("sponsor_type"),
                               c.getField("name").alias("name"), c.getField("class").alias("class")),
        ),
    )
    named = F.filter(entries, lambda e: e.getField("name").isNotNull() & (e.getField("name") != ""))
    first_of_key = F.filter(
        named,
        lambda e, i: ~F.exists(
            F.slice(named, 1, i),
            lambda p: (p.getField("sponsor_type") == e.getField("sponsor_type"))
            & (p.getField("name") == e.getField("name")),
        ),
    )
    return docs.select("nct_id", F.inline(first_of_key))


def _mesh(docs: DataFrame, module_name: str) -> DataFrame:
    module = F.col("doc").getField("derivedSection").getField(module_name)
    fields = [("id", "mesh_id"), ("term", "term")]
    stacked = F.concat(
        _tagged(module.getField("meshes"), F.lit(False), fields, "is_ancestor"),
        _tagged(module.getField("ancestors"), F.lit(True), fields, "is_ancestor"),
    )
    return docs.select("nct_id", F.inline(stacked)).select("nct_id", "mesh_id", "term", "is_ancestor")


def condition_mesh_terms(docs: DataFrame) -> DataFrame:
    return _mesh(docs, "conditionBrowseModule")


def intervention_mesh_terms(docs: DataFrame) -> DataFrame:
    return _mesh(docs, "interventionBrowseModule")


CHILD_BUILDERS = {
    "study_phases": study_phases,
    "study_conditions": study_conditions,
    "study_interventions": study_interventions,
    "study_outcomes": study_outcomes,
    "study_locations": study_locations,
    "study_sponsors": study_sponsors,
    "condition_mesh_terms": condition_mesh_terms,
    "intervention_mesh_terms": intervention_mesh_terms,
}
