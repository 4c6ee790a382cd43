"""Run one text operator from a shell or through ``spark-submit``. A step's output can be the next one's input."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hullmark.llm import warc
from hullmark.llm.chat import format_conversations
from hullmark.llm.exact_dedup import drop_exact_duplicates
from hullmark.llm.mixing import MixConfig, mix_sources
from hullmark.llm.packing import assemble_sequences, pack_pieces
from hullmark.llm.quality import drop_low_quality, url_domain
from hullmark.llm.secret_scan import scan_secrets
from hullmark.llm.sharding import assign_shards, write_shards
from hullmark.llm.simhash import drop_near_duplicates
from hullmark.llm.token_counts import count_tokens, read_piece_scores
from hullmark.llm.tokenizing import tokenize_documents
from hullmark.session import build_session, scratch_scope


def _load_json_file(path: str) -> dict | list:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="hullmark.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(dest="step", required=True, metavar="step")

    def add_step(name: str, description: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "input", help="Parquet table, or folder of archives, to read"
        )
        subparser.add_argument("output", help="new folder to write")
        return subparser

    add_step("scan-secrets", "List the secrets in each document.")
    add_step("drop-duplicates", "Keep one of all documents with the same text.")
    add_step("write-warc", "Archive a table of pages.")
    add_step("read-warc", "Turn archives into a table of chunks.")
    subparser = add_step(
        "count-tokens", "Count each document's tokens under a unigram model."
    )
    subparser.add_argument("--model", required=True, help="SentencePiece model file")
    subparser = add_step("filter-quality", "Keep the good documents of good hosts.")
    subparser.add_argument(
        "--url-column",
        help="take hosts from these URLs instead of from the column source",
    )
    subparser = add_step(
        "drop-near-duplicates", "Keep one of all documents with linked SimHashes."
    )
    subparser.add_argument(
        "--max-distance",
        type=int,
        default=3,
        help="most bits in which linked SimHashes differ",
    )
    subparser = add_step(
        "mix", "Drop and repeat documents until each source has its share of the words."
    )
    subparser.add_argument(
        "--weights",
        type=_load_json_file,
        required=True,
        help="JSON file with a weight per source",
    )
    subparser = add_step(
        "pack", "Tokenize documents and pack them into training sequences."
    )
    subparser.add_argument("--tokenizer", required=True, help="byte-level BPE file")
    subparser.add_argument(
        "--length", type=int, default=2048, help="most tokens in a sequence"
    )
    subparser.add_argument(
        "--end-id", type=int, default=0, help="token that ends every document"
    )
    subparser = add_step("shard", "Write documents as contiguous shards of equal size.")
    subparser.add_argument("--shards", type=int, default=16, help="number of shards")
    subparser = add_step("format-chats", "Write conversations as canonical JSON.")
    subparser.add_argument(
        "--tools",
        type=_load_json_file,
        default={},
        help="JSON file with an argument schema per tool",
    )
    return parser


def _apply_transform(df: DataFrame, args: Namespace) -> DataFrame:
    match args.step:
        case "scan-secrets":
            return scan_secrets(df)
        case "count-tokens":
            return count_tokens(df, read_piece_scores(args.model))
        case "filter-quality":
            return drop_low_quality(
                df, url_domain(args.url_column) if args.url_column else "source"
            )
        case "drop-duplicates":
            return drop_exact_duplicates(df)
        case "drop-near-duplicates":
            return drop_near_duplicates(df, max_distance=args.max_distance)
        case "mix":
            return mix_sources(df, MixConfig(args.weights))
        case "pack":
            pieces = tokenize_documents(df, args.tokenizer, args.length, args.end_id)
            return assemble_sequences(pack_pieces(pieces, args.length))
    return format_conversations(df, args.tools)


def _run_step(spark: SparkSession, args: Namespace) -> None:
    match args.step:
        case "read-warc":
            warc.read_chunks(spark, args.input).write.parquet(args.output)
        case "write-warc":
            warc.write_archives(spark.read.parquet(args.input), args.output)
        case "shard":
            write_shards(
                assign_shards(spark.read.parquet(args.input), args.shards), args.output
            )
        case _:
            _apply_transform(spark.read.parquet(args.input), args).write.parquet(
                args.output
            )


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        _run_step(spark, args)
