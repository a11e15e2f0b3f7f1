"""Test that each model produces valid output on any input and performs well on held-out data."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import islice
from string import ascii_lowercase

import pytest

from scholarspark.models.citations import predict_citations
from scholarspark.models.fields import predict_fields
from scholarspark.models.linking import link_papers
from scholarspark.models.people import rank_people, resolve_people
from scholarspark.models.suggestions import suggest_coauthors
from scholarspark.plans import learning
from scholarspark.sources.schemas import CATALOG, MATCH_LABEL_SCHEMA
from tests.comparing import assert_same_rows, select
from tests.corpora import (
    as_harvest,
    catalog_row,
    make_raw_df,
    make_records_df,
    write_data_folder,
)
from tests.runs import parametrize_runs


def collect_sets_by_key(pairs) -> dict:
    values_by_key = defaultdict(set)
    for key, value in pairs:
        values_by_key[key].add(value)
    return values_by_key


def read_paper_fields(data_dir: str) -> dict:
    return collect_sets_by_key(
        select(data_dir, "SELECT DISTINCT id, fos FROM catalog_flat")
    )


def read_coauthor_pairs(data_dir: str, year_filter: str) -> set:
    pairs_sql = f"""
        SELECT a, b FROM records, unnest(authors) AS x(a), unnest(authors) AS y(b) WHERE a <> b AND {year_filter}"""
    return set(select(data_dir, pairs_sql))


def read_author_venue_pairs(data_dir: str, year_filter: str) -> set:
    return set(
        select(
            data_dir,
            f"SELECT DISTINCT author, venue FROM flat_rows WHERE {year_filter}",
        )
    )


def count_popularity_baseline_hits(train_pairs: set, test_pairs: set) -> int:
    """Count hits for a baseline that recommends the five most popular unseen targets to each author."""
    target_counts = Counter(target for _, target in train_pairs)
    ranked = sorted(target_counts, key=lambda target: (-target_counts[target], target))
    return sum(
        (author, target) in test_pairs
        for author in {author for author, _ in train_pairs}
        for target in islice(
            (
                item
                for item in ranked
                if item != author and (author, item) not in train_pairs
            ),
            5,
        )
    )


def assert_unseen_and_ranked(rows: list, train_pairs: set) -> None:
    targets = {target for _, target in train_pairs}
    recommendations = defaultdict(list)
    for author, rank, target in sorted(rows):
        assert (
            target in targets
            and (author, target) not in train_pairs
            and target not in recommendations[author]
        )
        recommendations[author].append(target)
        assert rank == len(recommendations[author]) <= 5
    assert recommendations.keys() <= {author for author, _ in train_pairs}


TRAIN_TEST_SPLIT_SQL = """
    SELECT id, CASE WHEN count(fos) = 0 THEN 'unlabelled' WHEN min(year) < 2020 THEN 'training' ELSE 'test' END
    FROM records GROUP BY id"""


@parametrize_runs("predict_paper_field")
def test_every_non_training_paper_gets_a_field_seen_in_training(run):
    splits = dict(select(run.data_dir, TRAIN_TEST_SPLIT_SQL))
    fields = read_paper_fields(run.data_dir)
    assert_same_rows(
        [row[:2] for row in run.rows],
        [item for item in splits.items() if item[1] != "training"],
    )
    train_fields = {
        field
        for paper_id, split in splits.items()
        if split == "training"
        for field in fields[paper_id]
    }
    assert {row.predicted_fos for row in run.rows} <= train_fields


@parametrize_runs("predict_paper_field", on=["sample"])
def test_field_predictions_beat_majority_class_baseline(run):
    splits = dict(select(run.data_dir, TRAIN_TEST_SPLIT_SQL))
    fields = read_paper_fields(run.data_dir)
    majority_field = statistics.mode(
        field for key in splits if splits[key] == "training" for field in fields[key]
    )
    held_out = [row for row in run.rows if row.role == "test"]
    hits = sum(row.predicted_fos in fields[row.id] for row in held_out)
    assert hits >= 1.5 * sum(majority_field in fields[row.id] for row in held_out)


def test_venue_seen_in_three_training_papers_predicts_minority_field(spark):
    majority_rows = [
        catalog_row(f"c{i}", fos=["Common"], title="Notes", venue="General")
        for i in range(12)
    ]
    minority_rows = [
        catalog_row(f"b{i}", fos=["Broad"], title="Notes", venue="Niche")
        for i in range(3)
    ]
    test_row = catalog_row(
        "later", fos=["Broad"], title="Notes", venue="Niche", year=2020
    )
    assert predict_fields(
        make_records_df(spark, *majority_rows, *minority_rows, test_row), 2020
    ).collect() == [("later", "test", "Broad")]


@parametrize_runs("predict_citations")
def test_every_paper_gets_a_finite_citation_prediction(run):
    expected = select(
        run.data_dir,
        "SELECT id, ln(1 + greatest(max(n_citation), 0)) FROM catalog_records GROUP BY id",
    )
    assert_same_rows([row[:2] for row in run.rows], expected)
    assert all(math.isfinite(row.predicted) for row in run.rows)


@parametrize_runs("predict_citations", on=["sample"])
def test_citation_predictions_beat_mean_baseline(run):
    rmse = math.sqrt(
        statistics.fmean((row.predicted - row.log_citations) ** 2 for row in run.rows)
    )
    assert rmse <= 0.95 * statistics.pstdev(row.log_citations for row in run.rows)


@parametrize_runs("cluster_paper_topics")
def test_papers_with_identical_text_get_the_same_topic(run):
    text_sql = """
        SELECT id, to_json([list_sort(list(DISTINCT title)), list_sort(list(DISTINCT keyword))])
        FROM flat_rows GROUP BY id"""
    text_by_id = dict(select(run.data_dir, text_sql))
    assert sorted(row.id for row in run.rows) == sorted(text_by_id)
    assert {row.topic for row in run.rows} <= set(range(20))
    assert len({(text_by_id[paper_id], topic) for paper_id, topic in run.rows}) == len(
        set(text_by_id.values())
    )


@parametrize_runs("cluster_paper_topics", on=["sample"])
def test_topics_are_balanced_and_align_with_fields(run):
    fields = read_paper_fields(run.data_dir)
    clusters = collect_sets_by_key(
        (topic, paper_id) for paper_id, topic in run.rows
    ).values()

    def count_in_majority_field(paper_ids) -> int:
        return max(
            Counter(
                field for paper_id in paper_ids for field in fields[paper_id]
            ).values(),
            default=0,
        )

    assert max(map(len, clusters)) <= len(run.rows) / 2
    assert sum(map(count_in_majority_field, clusters)) >= 1.5 * count_in_majority_field(
        row.id for row in run.rows
    )


@parametrize_runs("predict_collaborations")
def test_suggested_coauthors_are_in_training_data_and_new_to_author(run):
    assert_unseen_and_ranked(run.rows, read_coauthor_pairs(run.data_dir, "year < 2020"))
    assert all(row.author != row.suggested for row in run.rows)


@parametrize_runs("predict_collaborations", on=["sample"])
def test_suggested_coauthors_beat_popularity_baseline(run):
    train_pairs = read_coauthor_pairs(run.data_dir, "year < 2020")
    test_pairs = read_coauthor_pairs(run.data_dir, "year >= 2020")
    assert sum(
        (row.author, row.suggested) in test_pairs for row in run.rows
    ) >= 2 * count_popularity_baseline_hits(train_pairs, test_pairs)


@parametrize_runs("recommend_venues")
def test_recommended_venues_are_in_training_data_and_new_to_author(run):
    assert_unseen_and_ranked(
        run.rows, read_author_venue_pairs(run.data_dir, "year < 2020")
    )


@parametrize_runs("recommend_venues", on=["sample"])
def test_recommended_venues_match_or_beat_popularity_baseline(run):
    train_pairs = read_author_venue_pairs(run.data_dir, "year < 2020")
    test_pairs = read_author_venue_pairs(run.data_dir, "year >= 2020")
    assert sum(
        (row.author, row.venue) in test_pairs for row in run.rows
    ) >= count_popularity_baseline_hits(train_pairs, test_pairs)


@parametrize_runs("link_sources")
def test_linkage_returns_one_row_per_harvest_paper(run):
    harvest_ids = select(
        run.data_dir, "SELECT DISTINCT id FROM harvest_papers WHERE id IS NOT NULL"
    )
    assert_same_rows([row[:1] for row in run.rows], harvest_ids)
    catalog_ids = {
        key
        for (key,) in select(
            run.data_dir, "SELECT id FROM catalog_papers WHERE id IS NOT NULL"
        )
    }
    assert all(
        row[1:] == (None, None)
        or (row.catalog_id in catalog_ids and 0 <= row.score <= 1)
        for row in run.rows
    )


@parametrize_runs("link_sources", on=["sample"])
def test_linkage_precision_and_recall_against_held_out_dois(run):
    catalog, harvest = (
        select(
            run.data_dir,
            f"SELECT id, lower(doi) FROM {table} WHERE id IS NOT NULL AND doi <> ''",
        )
        for table in ("catalog_papers", "harvest_papers")
    )
    catalog_ids_by_doi = collect_sets_by_key(
        (doi, catalog_id) for catalog_id, doi in catalog
    )
    true_links = {
        (harvest_id, catalog_id)
        for harvest_id, doi in harvest
        for catalog_id in catalog_ids_by_doi[doi]
    }
    predicted_links = {row[:2] for row in run.rows}
    catalog_dois = dict(catalog)
    harvest_dois = dict(harvest)
    links_with_dois = {
        (src, dst)
        for src, dst in predicted_links
        if src in harvest_dois and dst in catalog_dois
    }
    assert len(predicted_links & true_links) >= 0.9 * len(links_with_dois)
    assert len(predicted_links & true_links) >= 0.75 * len(true_links)


def run_record_linkage(
    spark, catalog: list[dict], harvest: list[dict], labels=()
) -> list:
    labels_df = make_raw_df(
        spark,
        [dict(zip(MATCH_LABEL_SCHEMA.names, (0, *label))) for label in labels],
        MATCH_LABEL_SCHEMA,
    )
    return sorted(
        link_papers(
            make_records_df(spark, *catalog),
            make_records_df(spark, *harvest),
            labels_df,
            min_score=0.5,
        ).collect()
    )


def make_papers_by_same_author(count: int) -> list[dict]:
    """Generate papers with random titles and the same author, venue and year."""
    rng = random.Random(8)
    titles = (
        " ".join("".join(rng.choices(ascii_lowercase, k=7)) for _ in range(5))
        for _ in range(count)
    )
    return [
        catalog_row(f"c{i}", ["Wei Wang"], title=title)
        for i, title in enumerate(titles)
    ]


def with_typo(row: dict) -> dict:
    typo_index = int(row["id"][1:]) * 4 % 39
    return row | {
        "id": f"h{row['id'][1:]}",
        "title": f"{row['title'][:typo_index]}0{row['title'][typo_index + 1 :]}",
    }


def test_unrelated_papers_do_not_affect_links(spark):
    catalog = make_papers_by_same_author(1009)
    harvest = [with_typo(row) for row in catalog[:9]]
    baseline_links = run_record_linkage(spark, catalog[:9], harvest)
    assert [row[:2] for row in baseline_links] == [(f"h{i}", f"c{i}") for i in range(9)]
    assert_same_rows(run_record_linkage(spark, catalog, harvest), baseline_links)


def test_single_positive_label_increases_match_scores(spark):
    catalog = make_papers_by_same_author(3)
    harvest = [with_typo(row) for row in catalog]
    without_labels = run_record_linkage(spark, catalog, harvest)
    with_labels = run_record_linkage(spark, catalog, harvest, [("c0", "h0", True)])
    assert all(
        after.score > before.score + 0.01
        for before, after in zip(without_labels, with_labels)
    )


@parametrize_runs("disambiguate_authors")
def test_every_named_mention_resolves_to_one_person(run):
    mentions_sql = r"""
        SELECT DISTINCT source, id, author.name
        FROM (
            SELECT 'catalog' AS source, id, unnest(authors) AS author FROM catalog_papers
            UNION ALL SELECT 'harvest', id, unnest(authors) FROM harvest_papers)
        WHERE id IS NOT NULL AND regexp_matches(author.name, '[\p{L}\p{Nd}]')"""
    assert_same_rows([row[:3] for row in run.rows], select(run.data_dir, mentions_sql))
    papers_by_person = collect_sets_by_key((row.person_id, row.id) for row in run.rows)
    names_by_person = collect_sets_by_key(
        (row.person_id, row.author) for row in run.rows
    )
    assert all(row.n_papers == len(papers_by_person[row.person_id]) for row in run.rows)
    assert all(row.person_name in names_by_person[row.person_id] for row in run.rows)


def test_disambiguation_splits_same_name_authors_and_merges_name_variants(spark):
    author_lists = [
        [("Wei Li", "North"), ("Ann Ash", None)],
        [("Wei Li", "North")],
        [("W. Li", None), ("Ann Ash", None)],
        [("Wei Li", "South"), ("Zoë Oak", "South")],
        [("WEI  LI", None), ("Oak, Zoe", None)],
        [("Z. Oak", None)],
        *([(f"Other Person{i}", None)] for i in range(30)),
    ]
    rows = [
        catalog_row(
            str(i), authors=[{"name": name, "org": org} for name, org in authors]
        )
        for i, authors in enumerate(author_lists)
    ]
    mentions_df = resolve_people({CATALOG: make_raw_df(spark, rows)})
    ranking_df = rank_people(mentions_df.withColumn("work", mentions_df.id)).drop(
        "person_id"
    )
    expected = [
        ("Oak, Zoe", 3, 3, 1, 1),
        ("Wei Li", 3, 2, 1, 1),
        ("Ann Ash", 2, 1, 1, 3),
        ("WEI  LI", 2, 2, 1, 3),
    ]
    assert ranking_df.where("n_works > 1").collect() == expected


def test_disambiguation_is_independent_of_mention_count(spark):
    rows = [
        catalog_row(
            f"{name} {i}", [name], venue=f"{name} {i}", keywords=[f"{name} {i}"]
        )
        for name, count in {"Five Times": 5, "Six Times": 6, "Many Times": 40}.items()
        for i in range(count)
    ]
    assert (
        resolve_people({CATALOG: make_raw_df(spark, rows)})
        .select("author", "person_id")
        .distinct()
        .count()
        == 3
    )


def test_person_ranking_deduplicates_papers_across_sources(spark, tmp_path):
    shared_paper = catalog_row("c1", ["Ann Ash"], doi="10.0/shared")
    harvest = [as_harvest(shared_paper | {"id": "h1", "title": "Written otherwise"})]
    data_dir = write_data_folder(
        tmp_path, [shared_paper, catalog_row("c2", ["Ann Ash"])], harvest
    )
    assert learning.person_ranking(spark, data_dir).drop("person_id").collect() == [
        ("Ann Ash", 2, 1, 0, 1)
    ]


@parametrize_runs("disambiguation_quality", on=["sample"])
def test_disambiguation_precision_and_recall_on_labelled_pairs(run):
    assert len(run.rows) == 2
    assert all(row.precision >= 0.8 and row.recall >= 0.6 for row in run.rows)


def test_citation_prediction_has_no_target_leakage(spark):
    other_papers = [
        catalog_row(str(i), n_citation=i, year=2000 + i % 7) for i in range(30)
    ]

    def predict(n_citation: int, extra_papers: list[dict]) -> float:
        papers_df = make_records_df(
            spark, catalog_row("own", n_citation=n_citation), *extra_papers
        )
        return predict_citations(papers_df).where("id = 'own'").first().predicted

    assert predict(0, other_papers) == pytest.approx(predict(10_000, other_papers))
    assert predict(10_000, []) == 0


def test_held_out_papers_do_not_leak_into_training(spark):
    train_rows = [
        catalog_row("a", ["Ann", "Bob"], fos=["Old"]),
        catalog_row("b", ["Bob", "Cy"], fos=["Old"]),
    ]
    test_rows = [
        catalog_row(key, ["Ann", "Cy", "Dee"], fos=["New"], year=2020) for key in "cde"
    ]
    papers_df = make_records_df(spark, *train_rows, *test_rows)
    assert_same_rows(
        predict_fields(papers_df, 2020), [(key, "test", "Old") for key in "cde"]
    )
    assert_same_rows(
        predict_fields(make_records_df(spark, *test_rows), 2020),
        [(key, "test", None) for key in "cde"],
    )
    assert_same_rows(
        suggest_coauthors(papers_df, 2020, 5), [("Ann", 1, "Cy"), ("Cy", 1, "Ann")]
    )
