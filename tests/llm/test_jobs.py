"""Test the corpus jobs on the supplied tables against reference SQL, brute force or held-out labels."""

import duckdb
import pyarrow as pa

from tallyhouse.definitions import load_query
from tallyhouse.llm import jobs
from tallyhouse.llm.neighbours import HashIndex
from tallyhouse.llm.toxicity import SeverityModel
from tests.comparison import assert_same_rows
from tests.failures import losing_shuffles


def expected(data_dir, query_name):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    return pa.table(connection.sql(load_query(query_name)))


def with_labels(spark, data_dir, result_df):
    return result_df.join(
        jobs.read(spark, data_dir, "labels").toDF("doc_id", "good", "insulting"),
        "doc_id",
    ).toPandas()


def test_near_duplicates_match_reference_sql(spark, medium_shop):
    assert_same_rows(
        jobs.near_duplicate_classes(spark, medium_shop),
        expected(medium_shop, "near_duplicate_classes"),
    )


def test_deduplicated_passages_match_reference_sql_after_shuffle_loss(
    spark, small_shop
):
    with losing_shuffles(spark):
        assert_same_rows(
            jobs.deduplicated_passages(spark, small_shop),
            expected(small_shop, "deduplicated_passages"),
        )


def test_nearest_neighbour_search_has_high_recall(spark, large_shop):
    vectors_df = jobs.read(spark, large_shop, "embeddings")
    ground_truth = set(
        HashIndex.build(vectors_df)
        .scan(vectors_df.where("vec_id % 20 = 0"), 20)["query_id", "vec_id"]
        .collect()
    )
    actual = set(
        jobs.nearest_neighbours(spark, large_shop)["query_id", "vec_id"].collect()
    )
    assert len(actual) == len(ground_truth) and len(
        actual & ground_truth
    ) >= 0.97 * len(ground_truth)


def test_packing_uses_near_minimal_sequence_count(spark, medium_shop):
    pieces_pdf = jobs.packed_pieces(spark, medium_shop).toPandas()
    assert pieces_pdf.sequence_id.nunique() <= pieces_pdf.length.sum() // 4096 + 2


def test_quality_rules_agree_with_unseen_labels(spark, medium_shop):
    labelled_pdf = with_labels(
        spark,
        medium_shop,
        jobs.quality_verdicts(spark, medium_shop).where("NOT base_failed"),
    )
    assert (labelled_pdf.kept == labelled_pdf.good).mean() > 0.99


def test_predicts_quality_of_held_out_documents(spark, medium_shop):
    held_out_pdf = with_labels(
        spark, medium_shop, jobs.quality_scores(spark, medium_shop).where("held_out")
    )
    assert (held_out_pdf.predicted == held_out_pdf.good).mean() > 0.97


def test_predicts_toxicity_of_held_out_documents(spark, large_shop):
    docs_df, labels_df = (
        jobs.read(spark, large_shop, table) for table in ("documents", "labels")
    )
    model = SeverityModel.fit(docs_df, labels_df.where("doc_id % 5 > 0"), "toxic")
    held_out_pdf = with_labels(
        spark, large_shop, model.score(docs_df.where("doc_id % 5 = 0"))
    )
    positive_rates = held_out_pdf.groupby("insulting").toxic.mean()
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85
