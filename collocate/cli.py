"""Command line: run one job over a data folder and save its result.

    python -m collocate list
    python -m collocate run collocations_by_decade --data /data/ngrams --out /out/top
    python -m collocate show top_words_per_decade --data /data/ngrams
    python -m collocate rank-files --unigrams eng=/in/1gram --bigrams eng=/in/2gram \\
        --stop-list /in/eng-stop.txt --out /out/top
    python -m collocate count-files --text /in/letters --out /out/counts

Jobs that define a file format (ranked text, saved stages, word counts,
compacted files, report files) are written in it; the others are saved as
Parquet.  ``--master`` defaults to whatever ``spark-submit`` provides.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.plans import (
    approximate,
    collocations,
    frequency_breaks,
    gapped_phrases,
    ingestion,
    joined_text,
    judges,
    judgment_evidence,
    judgments,
    lexicon,
    line_surprise,
    misreadings,
    next_words,
    phrases,
    profiles,
    saved_runs,
    significance,
    similar_words,
    stability,
    text_files,
    trends,
)
from collocate.sources import stoplists
from collocate.streaming import alerts
from collocate.streaming import counts as stream_counts
from collocate.streaming import ingest as stream_ingest
from collocate.streaming import refresh as stream_refresh
from collocate.streaming import upsert as stream_upsert

Job = Callable[[SparkSession, str], DataFrame]
Writer = Callable[[DataFrame, str], None]


def _parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def _ranked_text(order: list[str]) -> Writer:
    return lambda df, path: collocations.write_ranked_tsv(df, path, order)


def _partitioned_parquet(*cols: str) -> Writer:
    return lambda df, path: df.write.mode("errorifexists").partitionBy(*cols).parquet(path)


def _stage_lines_by_run(df: DataFrame, path: str) -> None:
    df.select("run_id", "stage", F.col("line").alias("value")).write.mode(
        "errorifexists"
    ).partitionBy("run_id", "stage").text(path)


JOBS: dict[str, tuple[Job, Writer]] = {
    "collocations_by_decade": (collocations.collocations_by_decade,
                               _ranked_text(["corpus", "decade", "rank"])),
    "collocations_latest_delivery": (collocations.collocations_latest_delivery,
                                     _ranked_text(["corpus", "decade", "rank"])),
    "collocations_all_years": (collocations.collocations_all_years,
                               _ranked_text(["corpus", "rank"])),
    "score_all_pairs": (collocations.score_all_pairs, _partitioned_parquet("corpus", "decade")),
    "association_measures": (collocations.association_measures,
                             _partitioned_parquet("corpus", "decade")),
    "collocation_decade_shift": (collocations.collocation_decade_shift, _parquet),
    "significant_collocations": (significance.significant_collocations, _partitioned_parquet("corpus", "decade")),
    "collocation_dictionary": (lexicon.collocation_dictionary, _partitioned_parquet("corpus")),
    "word_usage_change": (lexicon.word_usage_change, _parquet),
    "decade_keywords": (lexicon.decade_keywords, _ranked_text(["corpus", "decade", "rank"])),
    "stop_list_suggestions": (lexicon.stop_list_suggestions, _parquet),
    "misread_words": (misreadings.misread_words, _parquet),
    "word_frequency_breaks": (frequency_breaks.word_frequency_breaks, _parquet),
    "smoothed_next_words": (next_words.smoothed_next_words, _partitioned_parquet("corpus")),
    "similar_words": (similar_words.similar_words, _partitioned_parquet("corpus")),
    "judge_reliability": (judges.judge_reliability, _parquet),
    "counts_known_at_judgment": (judgment_evidence.counts_known_at_judgment, _parquet),
    "collocation_verdict_shifts": (judges.collocation_verdict_shifts, _parquet),
    "collocation_stability": (stability.collocation_stability, _parquet),
    "text_line_surprise": (line_surprise.text_line_surprise, _partitioned_parquet("corpus")),
    "join_collocations_in_files": (joined_text.join_collocations_in_files, _parquet),
    "gapped_phrases": (gapped_phrases.gapped_phrases, _parquet),
    "word_communities": (trends.word_communities, _parquet),
    "silent_shard_alerts": (alerts.silent_shard_alerts, _parquet),
    "longer_phrases": (phrases.longer_phrases, _parquet),
    "find_collocations_in_files": (phrases.find_collocations_in_files, _parquet),
    "inconsistent_pairs": (collocations.inconsistent_pairs, _parquet),
    "unmatched_pairs": (collocations.unmatched_pairs, _parquet),
    "ranked_report_lines": (collocations.ranked_report_lines, collocations.write_report_files),
    "unigram_decade_job": (profiles.unigram_decade_job, profiles.write_unigram_stage),
    "bigram_decade_job": (profiles.bigram_decade_job, profiles.write_bigram_stage),
    "decade_totals": (profiles.decade_totals, _parquet),
    "vocabulary_size_per_decade": (profiles.vocabulary_size_per_decade, _parquet),
    "word_frequency_trend": (profiles.word_frequency_trend, _parquet),
    "top_words_per_decade": (profiles.top_words_per_decade, _parquet),
    "top_pairs_by_count": (profiles.top_pairs_by_count, _parquet),
    "stopword_removed_share": (profiles.stopword_removed_share, _parquet),
    "corpus_profile_per_decade": (profiles.corpus_profile_per_decade, _parquet),
    "unigram_bigram_agreement": (profiles.unigram_bigram_agreement, _parquet),
    "new_words_per_decade": (profiles.new_words_per_decade, _parquet),
    "spelling_variants": (profiles.spelling_variants, _parquet),
    "ingest_unigram_records": (ingestion.ingest_unigram_records, _parquet),
    "ingest_bigram_records": (ingestion.ingest_bigram_records, _parquet),
    "quarantine_bad_records": (ingestion.quarantine_bad_records, _parquet),
    "reject_summary": (ingestion.reject_summary, _parquet),
    "dedupe_redelivered_records": (ingestion.dedupe_redelivered_records, _parquet),
    "shard_delivery_audit": (ingestion.shard_delivery_audit, _parquet),
    "year_histogram": (ingestion.year_histogram, _parquet),
    "stop_list_audit": (ingestion.stop_list_audit, _parquet),
    "load_stop_lists": (stoplists.load_stop_lists, _parquet),
    "read_stage_unigram_counts": (saved_runs.read_stage_unigram_counts, _parquet),
    "read_stage_bigram_counts": (saved_runs.read_stage_bigram_counts, _parquet),
    "read_stage_with_left": (saved_runs.read_stage_with_left, _parquet),
    "read_stage_pair_stats": (saved_runs.read_stage_pair_stats, _parquet),
    "join_left_unigram_job": (saved_runs.join_left_unigram_job,
                              lambda df, p: saved_runs.write_stage_files(df, p, "with_left")),
    "join_right_total_job": (saved_runs.join_right_total_job,
                             lambda df, p: saved_runs.write_stage_files(df, p, "pair_stats")),
    "llr_topk_job": (saved_runs.llr_topk_job, saved_runs.write_ranked_runs),
    "resume_after_stop": (saved_runs.resume_after_stop, saved_runs.write_ranked_runs),
    "stage_tsv_roundtrip": (saved_runs.stage_tsv_roundtrip, _stage_lines_by_run),
    "saved_run_drop_report": (saved_runs.saved_run_drop_report, _parquet),
    "word_count_job": (text_files.word_count_job, text_files.write_word_counts),
    "word_count_documents": (text_files.word_count_documents, text_files.write_word_counts),
    "tokenize_text_files": (text_files.tokenize_text_files, _parquet),
    "file_line_stats": (text_files.file_line_stats, _parquet),
    "compact_text_files": (text_files.compact_text_files, text_files.write_compacted),
    "collocation_rank_changes": (trends.collocation_rank_changes, _parquet),
    "persistent_collocations": (trends.persistent_collocations, _parquet),
    "collocation_word_components": (trends.collocation_word_components, _parquet),
    "judged_precision_at_k": (judgments.judged_precision_at_k, _parquet),
    "judged_pair_scores": (judgments.judged_pair_scores, _parquet),
    "llr_threshold_fit": (judgments.llr_threshold_fit, _parquet),
    "collocation_quality_classifier": (judgments.collocation_quality_classifier, _parquet),
    "stream_ingest_records": (stream_ingest.stream_ingest_records, _parquet),
    "stream_decade_counts": (stream_counts.stream_decade_counts, _parquet),
    "stream_word_count": (stream_counts.stream_word_count, text_files.write_word_counts),
    "upsert_decade_counts": (stream_upsert.upsert_decade_counts, _parquet),
    "stream_collocations_refresh": (stream_refresh.stream_collocations_refresh, _parquet),
    "approx_vocabulary_size": (approximate.approx_vocabulary_size, _parquet),
    "approx_distinct_pairs": (approximate.approx_distinct_pairs, _parquet),
    "approx_heavy_pairs": (approximate.approx_heavy_pairs, _parquet),
    "approx_count_quantiles": (approximate.approx_count_quantiles, _parquet),
    "approx_word_count": (approximate.approx_word_count, _parquet),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m collocate", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    for name in ("run", "show"):
        p = sub.add_parser(name, help="run a job and save it" if name == "run" else "print rows")
        p.add_argument("job", choices=sorted(JOBS))
        p.add_argument("--data", required=True, help="folder of <table>.parquet inputs")
        p.add_argument("--master", default=None)
        if name == "run":
            p.add_argument("--out", required=True, help="output path (must not exist)")
        else:
            p.add_argument("--rows", type=int, default=20)
    p = sub.add_parser("rank-files", help="rank the collocations of record files")
    for option in ("--unigrams", "--bigrams"):
        p.add_argument(option, required=True, action="append", metavar="CORPUS=PATH", help="SequenceFiles of one corpus")
    p.add_argument("--stop-list", required=True, action="append", help="text file of stop words")
    c = sub.add_parser("count-files", help="count the words of text files")
    c.add_argument("--text", required=True, help="text file or folder")
    for files in (p, c):
        files.add_argument("--out", required=True, help="output path (must not exist)")
        files.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name][0].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    from collocate.session import build_session

    spark = build_session(args.master)
    if args.command == "rank-files":
        unigrams, bigrams = (dict(p.split("=", 1) for p in given) for given in (args.unigrams, args.bigrams))
        top = collocations.collocations_from_record_files(spark, unigrams, bigrams, args.stop_list)
        collocations.write_ranked_tsv(top, args.out, ["corpus", "decade", "rank"])
        return
    if args.command == "count-files":
        text_files.write_word_counts(text_files.word_count_from_files(spark, args.text), args.out)
        return
    job, writer = JOBS[args.job]
    df = job(spark, args.data)
    if args.command == "run":
        writer(df, args.out)
    else:
        df.show(args.rows, truncate=False)
