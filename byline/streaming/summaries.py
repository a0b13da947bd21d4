"""Incremental streaming aggregations. Each micro-batch updates only the keys that appear in its records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, trunc
from pyspark.sql.streaming import StreamingQuery

from byline import schemas
from byline.analytics import reports
from byline.functions.text import category_codes, has_doi, iso_date
from byline.graph import Graph
from byline.operators.cleaning import clean_fields, explode_category_codes
from byline.operators.code_pairs import (
    code_sets,
    count_pairs,
    expand_pairs,
    in_both_orders,
)
from byline.operators.joins import filter_by_keys, prefilter_by_key_hash
from byline.operators.merge import Merge
from byline.operators.taxonomy import with_known_codes
from byline.schemas import PERSON_KEY
from byline.sources.store import Changes, Commit, Table, TableStore
from byline.sources.workspace import materialize, materialize_counted
from byline.streaming.feed import MicroBatch, Feed, LiveTable


class MonthlyCounts:
    """Record counts per stored category and update month.

    The grouping key has low cardinality, so all groups stay in Spark's state store and no late record is dropped.
    """

    TABLES = {
        "result": Table(
            "code string, month_start date, category_name string, n_records bigint",
            key=["code", "month_start"],
        )
    }

    def __init__(self, path: str, categories: DataFrame) -> None:
        self.store = TableStore(categories.sparkSession, path, self.TABLES)
        self.categories = categories

    def start(self, config: Feed) -> StreamingQuery:
        """Start the stream, resuming from its checkpoint."""
        records = config.records(self.store.spark).withColumn(
            "month_start", trunc(iso_date("update_date"), "month")
        )
        counts = (
            explode_category_codes(
                records.filter("month_start IS NOT NULL"), ["month_start"]
            )
            .join(self.categories, "code", "left_semi")
            .groupBy("code", "month_start")
            .agg(count("*").alias("n_records"))
        )

        def upsert(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the batch even if it is already committed; otherwise the state store would not advance.
            enriched = materialize(batch_df).join(
                self.categories.withColumnRenamed("name", "category_name"), "code"
            )
            config.commit_once(
                self.store, [batch_id], lambda _: Changes({"result": enriched})
            )

        return config.start_runs(counts.writeStream.outputMode("update"), upsert)

    def result(self) -> DataFrame:
        """Return the counts as of the last committed micro-batch."""
        return self.store.read("result")


class LatestPublications(LiveTable):
    """The latest valid record for each DOI by load order, with its version count."""

    TABLES = {
        "result": Table(
            "doi string, n_records bigint, last_seq bigint, id string, update_date date, newest_date date, "
            f"turn struct<chunk_no:bigint,seq:bigint,origin:{schemas.ORIGIN}>",
            key=["doi"],
        )
    }
    BY_CHUNK = False

    def __init__(self, path: str, categories: DataFrame) -> None:
        super().__init__(categories.sparkSession, path)
        self.categories = categories

    def prepare(self, raw: DataFrame) -> DataFrame:
        parsed = {
            "update_date": iso_date("update_date"),
            "categories": category_codes("categories"),
        }
        return (
            raw.filter(has_doi())
            .withColumns(parsed)
            .select("chunk_no", "seq", "turn", "doi", "id", *parsed)
        )

    def changes(self, batch: MicroBatch, head: Commit) -> Changes:
        valid_records = with_known_codes(batch.records, self.categories).filter(
            "size(codes) > 0"
        )
        updates = valid_records.selectExpr(
            "doi",
            "1L AS n_records",
            "seq AS last_seq",
            "id",
            "update_date",
            "update_date AS newest_date",
            "turn",
        )
        existing = filter_by_keys(
            self.store.look_up("result", head, updates, batch.n_rows),
            updates,
            ["doi"],
            batch.n_rows,
        )
        merged = (
            updates.unionByName(existing)
            .groupBy("doi")
            .agg(
                expr("sum(n_records) AS n_records"),
                expr("max(struct(turn, last_seq, id, update_date)) AS last"),
                expr("max(newest_date) AS newest_date"),
            )
        )
        return Changes(
            {"result": merged.select("doi", "n_records", "newest_date", "last.*")}
        )

    def result(self) -> DataFrame:
        return super().result().drop("turn")


class TopAuthors(LiveTable):
    """The top authors by publication count after each chunk, using a stored graph as a read-only baseline."""

    TABLES = {
        "result": Table(
            "chunk_no bigint, place int, name string, last_name string, n_publications bigint",
            key=["chunk_no", "place"],
        ),
        "new_dois": Table("doi string"),
        "new_authorships": Table(schemas.PERSON_EDGE),
    }

    def __init__(self, path: str, graph: Graph, limit: int = reports.LIMIT) -> None:
        super().__init__(graph.category.sparkSession, path)
        self.graph = graph
        self.limit = limit

    def prepare(self, raw: DataFrame) -> DataFrame:
        return clean_fields(raw, keep=["chunk_no", "turn"]).drop(
            *schemas.PUBLICATION_PROPERTIES
        )

    def changes(self, batch: MicroBatch, head: Commit) -> Changes:
        graph = replace(
            self.graph,
            publication=self.graph.publication.unionByName(
                self.store.read("new_dois", head), allowMissingColumns=True
            ),
            is_author=self.graph.is_author.unionByName(
                self.store.read("new_authorships", head)
            ),
        )
        merge = Merge(graph, batch.records.filter(has_doi()), n_records=batch.n_rows)
        new_authorships, n_added = materialize_counted(merge.new_authorships())
        candidates = graph.is_author.unionByName(new_authorships)
        if head.version:
            # Counts never decrease, so a top author was either already ranked or has just gained a publication.
            person_keys = new_authorships.select(PERSON_KEY).union(
                self.store.read("result", head).select(PERSON_KEY)
            )
            candidates = prefilter_by_key_hash(
                candidates, person_keys, PERSON_KEY, n_added + head.version * self.limit
            )
        top_authors = reports.top_authors(candidates, self.limit).selectExpr(
            f"{batch.chunk_no}L AS chunk_no", "*"
        )
        return Changes(
            {
                "result": top_authors,
                "new_dois": merge.new_dois(),
                "new_authorships": new_authorships,
            }
        )


class CategoryPairs(LiveTable):
    """Shared publication counts for each pair of stored categories, using a stored graph as the baseline."""

    TABLES = {
        "result": Table(
            "code1 string, code2 string, n_publications bigint", key=["code1", "code2"]
        ),
        "new_listings": Table(schemas.CATEGORY_EDGE),
    }
    BY_CHUNK = False

    def __init__(self, path: str, graph: Graph) -> None:
        super().__init__(graph.category.sparkSession, path)
        self.graph = graph

    def start(self, config: Feed) -> StreamingQuery:
        head = self.store.head()
        if not head.version:
            initial_counts = count_pairs(
                code_sets(self.graph.is_in, ["doi"]), "n_publications"
            )
            self.store.append(head, Changes({"result": initial_counts}))
        return super().start(config)

    def prepare(self, raw: DataFrame) -> DataFrame:
        return explode_category_codes(raw, ["chunk_no", "doi"])

    def changes(self, batch: MicroBatch, head: Commit) -> Changes:
        incoming_edges = batch.records.join(
            self.graph.category, "code", "left_semi"
        ).select("doi", "code")
        stored_edges = self.graph.is_in.unionByName(
            self.store.read("new_listings", head)
        )
        matching_edges = prefilter_by_key_hash(
            stored_edges, batch.records, ["doi"], batch.n_rows
        )
        changed_dois = materialize(
            incoming_edges.unionByName(
                matching_edges.selectExpr("*", "code AS old_code"),
                allowMissingColumns=True,
            )
            .groupBy("doi")
            .agg(
                expr("sort_array(collect_set(code)) AS new"),
                expr("sort_array(collect_set(old_code)) AS old"),
            )
            .filter("size(new) > size(old)")
        )
        # For each DOI that gained codes, retract the pairs of its old code set and add those of its new one.
        set_deltas = (
            changed_dois.selectExpr("stack(2, new, 1L, old, -1L) AS (codes, n)")
            .groupBy("codes")
            .agg(expr("sum(n) AS n"))
        )
        pair_deltas = (
            expand_pairs(set_deltas)
            .groupBy("code1", "code2")
            .agg(expr("sum(n) AS gain"))
            .filter("gain > 0")
        )
        counts = pair_deltas.join(
            self.store.read("result", head), ["code1", "code2"], "left"
        ).selectExpr(
            "code1", "code2", "coalesce(n_publications, 0) + gain AS n_publications"
        )
        new_edges = changed_dois.selectExpr(
            "doi", "explode(array_except(new, old)) AS code"
        )
        return Changes({"result": counts, "new_listings": new_edges})

    def result(self) -> DataFrame:
        return in_both_orders(super().result(), self.graph.category).select(
            "code1", "code2", "n_publications"
        )
