"""Operators for the custom field that lists a person's secondary units.

A value row references a field both directly and through its option, and the two can disagree.
Memberships use the direct reference, change detection uses the option's, and the record saved at
teardown requires both to match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline.keys import (
    FIELD_KEY,
    GROUP_NAME_KEY,
    OPTION_KEY,
    PERSON_KEY,
    TENANT_KEY,
    UNIT_KEY,
)
from musterline.operators.groups import group_name_for, get_units_with_group_names
from musterline.operators.joins import lookup_join, union_all
from musterline.operators.numbering import with_new_ids
from musterline.sources.tables import Tables

FIELD_TOOLTIP = "Further units this person goes to"
REPORT_COLUMNS = ["first_name", "last_name", "home_unit", "option_value"]


def get_secondary_fields(tables: Tables, *columns: str) -> DataFrame:
    """Return the keys of fields with the secondary field's name; a tenant may have several."""
    is_secondary = F.col("field_name") == tables.rules.field_name
    return tables.custom_field.where(is_secondary).select(*FIELD_KEY, *columns)


def get_first_secondary_fields(tables: Tables) -> DataFrame:
    """Return each tenant's secondary field with the lowest id, and its ``field_rank``."""
    return (
        get_secondary_fields(tables, "sort_rank")
        .groupBy(TENANT_KEY)
        .agg(
            F.min("field_id").alias("field_id"),
            F.min_by("sort_rank", "field_id").alias("field_rank"),
        )
    )


def filter_to_secondary_fields(tables: Tables, df: DataFrame) -> DataFrame:
    """Return the rows whose ``field_id`` references a secondary field."""
    return lookup_join(df, get_secondary_fields(tables), FIELD_KEY, "semi")


def get_secondary_choices(tables: Tables) -> DataFrame:
    """Inner join secondary field values to options, adding the text and ``option_field_id``."""
    options = tables.custom_field_option.select(
        *OPTION_KEY, "option_value", F.col("field_id").alias("option_field_id")
    )
    return lookup_join(
        filter_to_secondary_fields(tables, tables.custom_field_value),
        options,
        OPTION_KEY,
    )


def get_choices_of_secondary_options(tables: Tables) -> DataFrame:
    """Return value rows of any field that reference a secondary field option, with its text."""
    options = filter_to_secondary_fields(
        tables,
        tables.custom_field_option.select(*OPTION_KEY, "field_id", "option_value"),
    )
    return lookup_join(tables.custom_field_value, options.drop("field_id"), OPTION_KEY)


def get_secondary_group_names(tables: Tables) -> DataFrame:
    """Each person with the ``group_name`` of each of their secondary units, once."""
    group_name = group_name_for("option_value", tables.rules)
    return get_secondary_choices(tables).select(*PERSON_KEY, group_name).distinct()


def get_secondary_units(tables: Tables) -> DataFrame:
    """Return distinct (person, secondary unit) pairs matched by name, including unknown people."""
    units = get_units_with_group_names(tables).select(*GROUP_NAME_KEY, "unit_id")
    return lookup_join(get_secondary_group_names(tables), units, GROUP_NAME_KEY).select(
        *PERSON_KEY, "unit_id"
    )


def find_unselected_units(
    tables: Tables, person_groups: DataFrame, people: DataFrame
) -> DataFrame:
    """Map the group names of ``people`` to recording units, excluding home and selected units."""
    units = tables.unit.where(F.col("recording_days") > 0).select(
        *UNIT_KEY, "unit_name", group_name_for("unit_name", tables.rules)
    )
    unselected = person_groups.join(
        get_secondary_group_names(tables), [*PERSON_KEY, "group_name"], "anti"
    )
    home_units = people.select(*PERSON_KEY, F.col("unit_id").alias("home_unit_id"))
    return lookup_join(
        unselected.join(home_units, PERSON_KEY), units, GROUP_NAME_KEY
    ).where(F.col("unit_id") != F.col("home_unit_id"))


def build_secondary_sentences(tables: Tables) -> DataFrame:
    """Build a sentence per known person and selected option; null if a name or its text is null."""
    selections = (
        get_secondary_choices(tables)
        .where(F.col("field_id") == F.col("option_field_id"))
        .select(*PERSON_KEY, "option_id", "option_value")
        .distinct()
    )
    infix = F.lit(f" was in {tables.rules.field_name}: ")
    sentence = F.concat("first_name", F.lit(" "), "last_name", infix, "option_value")
    return selections.join(tables.person, PERSON_KEY).select(
        *PERSON_KEY, "option_id", sentence.alias("sentence")
    )


def build_missing_fields(tables: Tables) -> DataFrame:
    """Build a ``custom_field`` row, ranked last, for each tenant without the secondary field."""
    field_name = tables.rules.field_name
    tenants_without_field = (
        union_all(tables.custom_field, tables.unit.select(TENANT_KEY))
        .groupBy(TENANT_KEY)
        .agg(
            F.max("sort_rank").alias("top"),
            F.count_if(F.col("field_name") == field_name).alias("has"),
        )
        .where(F.col("has") == 0)
    )
    return with_new_ids(tenants_without_field, "field_id", tables, TENANT_KEY).select(
        "field_id",
        "tenant_id",
        F.lit(field_name).alias("field_name"),
        F.try_add("top", F.lit(1)).alias("sort_rank"),
        F.lit("select").alias("field_type"),
        F.lit(1).alias("allow_multiple"),
        F.lit(FIELD_TOOLTIP).alias("tooltip"),
    )


def build_missing_options(tables: Tables) -> DataFrame:
    """Build a ``custom_field_option`` row for each recording unit missing from the field's options.

    New ranks start at 0 regardless of existing ranks, unless ``rank_new_options_last`` is set.
    """
    units = tables.unit.where(F.col("recording_days") > 0).select(
        *UNIT_KEY, F.col("unit_name").alias("option_value")
    )
    join_keys = [*FIELD_KEY, "option_value"]
    required = lookup_join(
        units, get_first_secondary_fields(tables).select(FIELD_KEY), TENANT_KEY
    )
    missing = required.join(
        tables.custom_field_option.select(join_keys), join_keys, "anti"
    )
    new_options = with_new_ids(missing, "option_id", tables, UNIT_KEY)
    # New ids are consecutive within a field, so the offset from the first id gives the rank.
    first_rank = (
        F.zeroifnull(F.max("sort_rank") + 1)
        if tables.rules.rank_new_options_last
        else 0
    )
    rank_offsets = (
        union_all(
            new_options, tables.custom_field_option.select(*FIELD_KEY, "sort_rank")
        )
        .groupBy(FIELD_KEY)
        .agg((F.min("option_id") - first_rank).alias("origin"))
    )
    rank = (F.col("option_id") - F.col("origin")).cast("int").alias("sort_rank")
    return lookup_join(new_options, rank_offsets.dropna(), FIELD_KEY).select(
        "option_id", *join_keys, rank
    )


def build_report_definitions(tables: Tables) -> DataFrame:
    """Build the saved report's filter, columns and sort order for each tenant with the field."""
    return get_first_secondary_fields(tables).select(
        "tenant_id",
        F.lit(tables.rules.report_name).alias("report_name"),
        "field_id",
        F.lit("any").alias("field_criterion"),
        F.lit(",".join(REPORT_COLUMNS)).alias("shown_columns"),
        F.lit("last_name").alias("sort_by"),
    )
