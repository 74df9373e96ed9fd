"""Multi-term substring search over cases, backed by an inverted index kept in sync with the case table."""

from pyspark.sql import DataFrame

from paywarden.operators.frames import create_small_df
from paywarden.operators.joins import lookup_join
from paywarden.operators.key_sets import KeySet
from paywarden.operators.lineage import staged
from paywarden.operators.text_index import TextIndex
from paywarden.plans.cases import CASE_IDS
from paywarden.sources import names
from paywarden.sources.tables import Tables
from paywarden.sources.warehouse import Warehouse

CASE_INDEX = TextIndex(
    fields=(
        "case_title",
        "customer_id",
        "transaction_id",
        "case_description",
        "recommended_action",
    ),
    number=CASE_IDS.number,
)


def get_or_build_case_index(warehouse: Warehouse) -> DataFrame:
    """Return the sorted case index, rebuilding it on the first search after the case table changes."""

    def build_postings(tables: Tables) -> DataFrame:
        return CASE_INDEX.postings(tables[names.CASES]).orderBy("gram", "block")

    return warehouse.derived(names.CASE_INDEX, [names.CASES], build_postings)


def search_cases(warehouse: Warehouse, search_texts_df: DataFrame) -> DataFrame:
    """Return one row per distinct `search_text` and matching case, with `matched_fields` and all case columns.

    Matching is case-insensitive, has no wildcards and never spans two fields. Null and empty search texts match
    nothing. Only the candidate cases returned by the index are read and verified.
    """
    terms_df = (
        search_texts_df.select("search_text").filter("search_text <> ''").distinct()
    )
    case_numbers_df = CASE_INDEX.candidates(
        get_or_build_case_index(warehouse), terms_df
    )
    candidates_df = staged(
        case_numbers_df.selectExpr(
            "search_text", f"{CASE_IDS.id_of('number')} AS case_id"
        )
    )
    cases_df = KeySet.of(candidates_df, "case_id").narrow(
        warehouse[names.CASES], "case_id"
    )
    return CASE_INDEX.verified(lookup_join(candidates_df, cases_df, "case_id", "inner"))


def find_cases_containing(warehouse: Warehouse, text: str) -> DataFrame:
    """Return the rows of the case table that contain `text`."""
    matches_df = search_cases(
        warehouse, create_small_df(warehouse.spark, [(text,)], "search_text STRING")
    )
    return matches_df.drop("search_text", "matched_fields")
