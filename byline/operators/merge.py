"""Compute the changes from merging a batch of cleaned records into the graph.

The result is equivalent to applying the records one at a time in sequence (``turn``) order, but is
computed with joins and aggregates:

* A record is *admitted* if it lists a known category code. It overwrites all properties of its DOI's
  publication and adds an edge per known code.
* A record is *attached* if its DOI has a publication after the record is applied. It adds its
  authors, and a submitter edge if the submitter exists as a person by then.
* Edges and persons are append-only.

All order-dependent logic reduces to the first or last ``turn`` per key. These are partially aggregated
before the shuffle, so even a placeholder DOI on a third of the records causes no skew. Admitted
records are always attached, so only the few unadmitted ones are shuffled with their authors.
Stored tables are filtered by the batch's keys during the scan, before any shuffle.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, isnull, lit, size

from byline.graph import Graph
from byline.operators import taxonomy
from byline.operators.joins import (
    find_new_rows,
    prefilter_by_key_hash,
    skew_join,
    union_with_new_flag,
)
from byline.operators.ranking import with_position_in_group
from byline.schemas import PERSON_KEY, PUBLICATION_PROPERTIES
from byline.sources.workspace import materialize, materialize_with_metrics

_PROPERTIES = f"struct({', '.join(PUBLICATION_PROPERTIES)})"
_HAS_FULL_NAME = "name IS NOT NULL AND last_name IS NOT NULL"
_EXISTS_AT_SEQUENCE = "is_stored OR first_turn <= turn"
_SOURCE_AND_TARGET_AGGS = (
    "max_by(offered, turn) AS offered",
    "any_value(stored, true) AS stored",
)
_IS_CHANGED = "offered IS NOT NULL AND offered IS DISTINCT FROM stored"


class Merge:
    """A merge of taxonomy ``entries``, followed by ``records``, into ``graph``.

    ``records`` are cleaned records with a unique ``turn`` of any sortable type. If they also have a
    ``chunk_no``, only entries from pages up to that chunk apply. They are read several times, so
    materialize them if they are expensive to compute. ``n_records`` is an optional upper bound on their count.

    Set ``all_tables`` if changes to every table will be requested. The results are the same, but a single scan
    of the stored publications then finds both those that change and those that records attach to.
    """

    def __init__(
        self,
        graph: Graph,
        records: DataFrame,
        entries: DataFrame | None = None,
        n_records: int | None = None,
        all_tables: bool = False,
    ) -> None:
        self.graph = graph
        # Spark evaluates lambdas over in-memory rows during planning, which is not thread-safe.
        self.records = (
            records if records.inputFiles() else materialize(records, "records")
        )
        self.entries = entries
        self.n_records = self.records.count() if n_records is None else n_records
        self.all_tables = all_tables

    def changes(self) -> dict[str, DataFrame]:
        """Return the rows to upsert, by table. If there are entries, the full category table is included."""
        changes = {
            **self._additions(),
            "publication": self.changed_publications().drop("action"),
        }
        if self.entries is not None:
            changes["category"] = taxonomy.upsert_categories(
                self.graph.category, self.entries
            )
        return changes

    def differences(self) -> dict[str, DataFrame]:
        """Return only the inserted or updated rows, by table, each with its ``action``."""
        diffs = {
            table: df.withColumn("action", lit("inserted"))
            for table, df in self._additions().items()
        }
        diffs["publication"] = self.changed_publications()
        if self.entries is not None:
            diffs["category"] = changed_categories(self.graph.category, self.entries)
        return diffs

    def changed_publications(self) -> DataFrame:
        """Return each DOI's latest admitted record, with its ``action``, if it differs from the stored row."""
        if self.all_tables:
            return _detect_changes(self._dois, "doi")
        source = self._admitted.selectExpr("doi", "turn", f"{_PROPERTIES} AS offered")
        return _detect_changes(
            _align_source_and_target(source, self._stored_publications, "doi"), "doi"
        )

    def new_dois(self) -> DataFrame:
        """Return the admitted DOIs that have no stored publication yet."""
        return find_new_rows(
            self._admitted, self.graph.publication.select("doi"), self.n_records
        )

    def new_authorships(self) -> DataFrame:
        """Return the author edges that are not yet in the graph."""
        return find_new_rows(
            self.authorships(), self.graph.is_author, self._credits[1]["n_people"]
        )

    def listings(self) -> DataFrame:
        """Return a ``(doi, code)`` row for each known category code of every record."""
        return self._judged.selectExpr("doi", "explode(codes) AS code")

    def authorships(self) -> DataFrame:
        """Return a row for each author of every attached record, with its ``doi`` and ``turn``."""
        return (
            self._credits[0]
            .selectExpr("inline(authors)", "doi", "turn")
            .filter(_HAS_FULL_NAME)
        )

    def submissions(self) -> DataFrame:
        """Return submitters of attached records who are stored, or authored that or an earlier attached record."""
        contributors, counts = self._credits
        submitters = contributors.select("submitter.*", "doi", "turn", "is_own").filter(
            _HAS_FULL_NAME
        )
        valid_submitters = submitters.filter("is_own")
        # Cleaning selects submitters from the record's authors, so most loads skip this lookup.
        if n_non_authors := counts["n_outsiders"]:
            non_authors = submitters.filter("NOT is_own")
            occurrences = _collect_node_occurrences(
                non_authors,
                self.authorships(),
                self.graph.person,
                PERSON_KEY,
                n_non_authors,
            )
            valid_submitters = valid_submitters.union(
                _filter_resolvable_references(
                    non_authors,
                    _aggregate_first_occurrences(occurrences, PERSON_KEY),
                    PERSON_KEY,
                )
            )
        return valid_submitters

    def outcomes(self) -> DataFrame:
        """Classify each record as admitted, attached only, too early (its DOI is created later), or rejected."""
        outcome = f"CASE WHEN {_EXISTS_AT_SEQUENCE} THEN 'attached' WHEN first_turn > turn THEN 'too_early' END"
        unadmitted = skew_join(self._unadmitted, self._openings, "doi", "left")
        return self._admitted.selectExpr(
            "turn", "doi", "size(codes) AS n_known_codes", "'admitted' AS outcome"
        ).union(
            unadmitted.selectExpr(
                "turn", "doi", "0", f"coalesce({outcome}, 'rejected')"
            )
        )

    def history(self) -> DataFrame:
        """Return every publication version that the merge writes, compared with the version it overwrites.

        Adjacent versions are joined on their version number, because a window would put all versions
        of a placeholder DOI into one task.
        """
        updates = self._admitted.selectExpr("doi", "turn", f"{_PROPERTIES} AS current")
        versions = with_position_in_group(
            updates, ["doi"], ["turn"], "version_no", start=1
        )
        previous_versions = versions.selectExpr(
            "doi", "version_no + 1 AS version_no", "current AS previous"
        ).unionByName(
            self._stored_publications.selectExpr(
                "doi", "1L AS version_no", "stored AS previous"
            )
        )
        next_versions = versions.selectExpr(
            "doi", "version_no - 1 AS version_no", "turn AS next_turn"
        )
        nulled_flags = (
            f"int(current.{name} IS NULL AND previous.{name} IS NOT NULL)"
            for name in PUBLICATION_PROPERTIES
        )
        return (
            versions.join(previous_versions, ["doi", "version_no"], "left")
            .join(next_versions, ["doi", "version_no"], "left")
            .selectExpr(
                "doi",
                "version_no",
                "turn",
                "next_turn",
                "current.*",
                "(current.update_date < previous.update_date) IS TRUE AS went_back",
                f"{' + '.join(nulled_flags)} AS n_erased",
            )
        )

    def _additions(self) -> dict[str, DataFrame]:
        n_contributors = self._credits[1]["n_people"]
        stored_category_edges = prefilter_by_key_hash(
            self.graph.is_in, self.records, ["doi"], self.n_records
        )
        return {
            "person": find_new_rows(
                self.authorships(), self.graph.person, n_contributors
            ),
            "is_in": union_with_new_flag(stored_category_edges, self.listings())
            .filter("is_new")
            .drop("is_new"),
            "is_author": self.new_authorships(),
            "submitted": find_new_rows(
                self.submissions(), self.graph.submitted, self.n_records
            ),
        }

    @cached_property
    def _judged(self) -> DataFrame:
        return taxonomy.with_known_codes(
            self.records, self.graph.category, self.entries
        )

    @cached_property
    def _admitted(self) -> DataFrame:
        return self._judged.filter("size(codes) > 0")

    @cached_property
    def _unadmitted(self) -> DataFrame:
        return self._judged.filter("size(codes) = 0")

    @cached_property
    def _credits(self) -> tuple[DataFrame, dict[str, int]]:
        """One row per attached record with its authors and submitter, plus contributor counts."""
        columns = ["doi", "turn", "authors", "submitter"]
        attached_only = _filter_resolvable_references(
            self._unadmitted.select(columns), self._openings, ["doi"]
        )
        attached = self._admitted.select(columns).union(attached_only)
        is_non_author = "NOT is_own AND submitter.name IS NOT NULL AND submitter.last_name IS NOT NULL"
        return materialize_with_metrics(
            attached.selectExpr(
                "*", "array_contains(authors, submitter) IS TRUE AS is_own"
            ),
            n_people=expr("coalesce(sum(array_size(authors)), 0) + count(submitter)"),
            n_outsiders=expr(f"count_if({is_non_author})"),
        )

    @cached_property
    def _openings(self) -> DataFrame:
        """The ``is_stored`` flag and ``first_turn`` of the DOIs referenced by unadmitted records."""
        if self.all_tables:
            return self._dois.filter("is_claimed").select(
                "doi", "is_stored", "first_turn"
            )
        occurrences = _collect_node_occurrences(
            self._unadmitted,
            self._admitted,
            self.graph.publication,
            ["doi"],
            self.n_records,
        )
        return _aggregate_first_occurrences(occurrences, ["doi"])

    @cached_property
    def _dois(self) -> DataFrame:
        """One row per publication that the batch changes or an unadmitted record references (``is_claimed``)."""
        source = self._judged.withColumn("is_claim", size("codes") == 0).selectExpr(
            "doi",
            "is_claim",
            "if(is_claim, NULL, turn) AS turn",
            f"if(is_claim, NULL, {_PROPERTIES}) AS offered",
        )
        occurrences = source.unionByName(
            self._stored_publications, allowMissingColumns=True
        )
        occurrences = occurrences.withColumn("is_stored", isnotnull("stored"))
        dois = _aggregate_first_occurrences(
            occurrences,
            ["doi"],
            "bool_or(is_claim) AS is_claimed",
            *_SOURCE_AND_TARGET_AGGS,
        )
        return materialize(
            dois.filter(
                f"({_IS_CHANGED}) OR (is_claimed AND (is_stored OR offered IS NOT NULL))"
            ),
            "dois",
        )

    @cached_property
    def _stored_publications(self) -> DataFrame:
        """The stored properties of the batch's DOIs. The prefilter is approximate, so others may be included."""
        candidates = prefilter_by_key_hash(
            self.graph.publication, self.records, ["doi"], self.n_records
        )
        return candidates.selectExpr("doi", f"{_PROPERTIES} AS stored")


def changed_categories(categories: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each code's latest entry, with its ``action``, if it differs from the stored row."""
    source = taxonomy.latest_names(entries).selectExpr(
        "code", "0 AS turn", "struct(name) AS offered"
    )
    return _detect_changes(
        _align_source_and_target(
            source, categories.selectExpr("code", "struct(name) AS stored"), "code"
        ),
        "code",
    )


def apply_upserts(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert ``changes`` into a node table and return every row with its ``action``."""
    changes = materialize(changes, "changes")
    return changes.unionByName(
        target.join(changes, key, "left_anti").withColumn("action", lit("unchanged"))
    )


def _align_source_and_target(
    source: DataFrame, target: DataFrame, key: str
) -> DataFrame:
    """Pair the latest source value (``offered``) with the target value (``stored``) for each key."""
    return (
        source.unionByName(target, allowMissingColumns=True)
        .groupBy(key)
        .agg(*map(expr, _SOURCE_AND_TARGET_AGGS))
    )


def _detect_changes(nodes: DataFrame, key: str) -> DataFrame:
    return nodes.filter(_IS_CHANGED).selectExpr(
        key, "offered.*", "if(stored IS NULL, 'inserted', 'updated') AS action"
    )


def _filter_resolvable_references(
    references: DataFrame, first_occurrences: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Keep the ``references`` whose node is already stored, or is created at or before their ``turn``."""
    return skew_join(
        references, first_occurrences, key_cols, "left_semi", where=_EXISTS_AT_SEQUENCE
    )


def _collect_node_occurrences(
    references: DataFrame,
    incoming: DataFrame,
    stored: DataFrame,
    key_cols: list[str],
    n_references: int,
) -> DataFrame:
    """Union the incoming (with ``turn``) and stored (flagged ``is_stored``) occurrences of the referenced nodes."""
    occurrences = incoming.select(*key_cols, "turn").unionByName(
        stored.select(key_cols), allowMissingColumns=True
    )
    return prefilter_by_key_hash(
        occurrences, references, key_cols, n_references
    ).withColumn("is_stored", isnull("turn"))


def _aggregate_first_occurrences(
    occurrences: DataFrame, key_cols: list[str], *extra_aggs: str
) -> DataFrame:
    """Compute each node's ``is_stored`` flag, the ``first_turn`` that would create it, and any ``extra_aggs``."""
    base_aggs = "bool_or(is_stored) AS is_stored", "min(turn) AS first_turn"
    return occurrences.groupBy(key_cols).agg(*map(expr, base_aggs + extra_aggs))
