"""Derive each cube's collection parameters from its metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborfisc import codes
from laborfisc.operators.parsing import with_pushdown_barrier
from laborfisc.sources.cubes import STRICT_JSON


def describe_cubes(metadata: DataFrame) -> DataFrame:
    """Return one row per cube with its frequency, territorial `levels` and `classification_ids`.

    A cube is `readable` if its metadata is a single JSON object. Missing lists default to empty.
    `nivel` is the collection level: state if available, otherwise country.
    """
    # `from_json` ignores trailing content, so wrap the body in a two-element array to detect it.
    items = F.from_json(
        F.expr("'[' || body || ',null]'"), "array<map<string,string>>", STRICT_JSON
    )
    parsed = with_pushdown_barrier(metadata.select("tabela_id", items.alias("items")))
    fields = F.expr("if(size(items) = 2, get(items, 0), NULL)")
    periodicity = F.from_json(fields["periodicidade"], "frequencia string")
    territory = F.from_json(fields["nivelTerritorial"], "Administrativo array<string>")
    classifications = F.from_json(fields["classificacoes"], "array<string>")
    ids = F.transform(classifications, lambda entry: F.get_json_object(entry, "$.id"))
    has_states = F.array_contains("levels", f"N{codes.STATE_LEVEL}")
    return parsed.select(
        "tabela_id",
        fields.isNotNull().alias("readable"),
        periodicity["frequencia"].alias("frequencia"),
        _compact_or_empty(territory["Administrativo"]).alias("levels"),
        _compact_or_empty(ids).alias("classification_ids"),
    ).withColumn(
        "nivel",
        F.when(has_states, f"n{codes.STATE_LEVEL}").otherwise(
            f"n{codes.COUNTRY_LEVEL}"
        ),
    )


def build_cube_catalog(metadata: DataFrame) -> DataFrame:
    """Return the territorial level and classification selectors to request for each cube.

    The sex classification selects male and female; the others select all categories.
    """
    selectors = F.transform(
        "classification_ids",
        lambda code: F.when(
            code == codes.SEX_CLASSIFICATION, codes.BOTH_SEXES_SELECTOR
        ).otherwise(F.format_string("/c%s/all", code)),
    )
    is_readable = F.col("readable")
    return describe_cubes(metadata).select(
        "tabela_id",
        "readable",
        "frequencia",
        F.when(is_readable, F.col("nivel")).alias("nivel"),
        F.when(is_readable, F.array_join(selectors, "")).alias("classificacoes"),
    )


def _compact_or_empty(values: Column) -> Column:
    return F.coalesce(F.array_compact(values), F.array())
