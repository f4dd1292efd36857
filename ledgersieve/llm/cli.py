"""Prepare training data. Each command reads one Parquet table and writes a new one."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.llm import (
    alignment,
    approximate_search,
    bpe,
    chat,
    exact_search,
    html_extraction,
    language,
    licenses,
    mixing,
    periodic_runs,
    simhash,
    substring_dedup,
    token_counts,
)
from ledgersieve.llm.chat_templates import TEMPLATES
from ledgersieve.llm.vocabularies import Vocabulary


class Commands:
    """One method per command. Its docstring is the command's help text."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options
        self.rows = spark.read.parquet(options.input)

    def extract(self) -> DataFrame:
        """Replace the html of each page by the text of its article."""
        return html_extraction.extract_text(self.rows).drop("html")

    def identify(self) -> DataFrame:
        """Add each text's language, and whether that is in doubt."""
        dictionaries = language.fit_dictionaries(
            self.spark.read.parquet(self.options.labelled)
        )
        return language.identify(self.rows, dictionaries, self.options.min_margin)

    def scan_licenses(self) -> DataFrame:
        """Add the licences that each text names or quotes."""
        own = (
            licenses.load_templates(self.options.templates)
            if self.options.templates
            else []
        )
        return licenses.scan(
            self.rows, licenses.common_templates() + own, self.options.min_dice
        )

    def drop_copies(self) -> DataFrame:
        """Keep the document with the smallest id of each group of near copies."""
        return simhash.drop_near_duplicates(
            self.rows, max_distance=self.options.max_distance
        )

    def cut_repeats(self) -> DataFrame:
        """Cut out the passages that a document with a smaller id also holds."""
        return substring_dedup.remove_repeats(
            self.rows, self.options.window, from_files=True
        )

    def find_runs(self) -> DataFrame:
        """Add the stretches in which each text repeats itself, and the text without them."""
        return periodic_runs.find_runs(
            self.rows, self.options.min_repeats, self.options.min_words
        )

    def format_chats(self) -> DataFrame:
        """Write the turns of each conversation as one text with a loss mask."""
        return chat.format_conversations(self.rows, TEMPLATES[self.options.template])

    def mix(self) -> DataFrame:
        """Leave out or repeat documents so that their sources meet the weights."""
        options = self.options
        mix = mixing.SourceMixer(
            self.rows, options.weights, [options.budget], options.max_passes
        )
        return mix.documents()

    def encode(self) -> DataFrame:
        """Add the token ids of each text."""
        return bpe.encode(self.rows, bpe.BytePairTokenizer(self.options.tokenizer))

    def decode(self) -> DataFrame:
        """Add the text of each list of token ids."""
        return bpe.decode(self.rows, bpe.BytePairTokenizer(self.options.tokenizer))

    def count_tokens(self) -> DataFrame:
        """Add the number of unigram pieces of each text."""
        vocabulary = token_counts.Unigrams.from_sentencepiece(self.options.tokenizer)
        return token_counts.count_tokens(self.rows, vocabulary)

    def align(self) -> DataFrame:
        """Add each text's tokens under two tokenizers, and which of them overlap."""
        return alignment.align(self.rows, self.options.a, self.options.b)

    def pair_tokens(self) -> DataFrame:
        """Count how often each token of one tokenizer overlaps each of another."""
        aligned = alignment.align(
            self.rows, self.options.a, self.options.b, ["id_pairs"]
        )
        return alignment.count_token_pairs(aligned)

    def top_k(self) -> DataFrame:
        """Find exactly the best embeddings for each query."""
        queries = self.spark.read.parquet(self.options.queries)
        return exact_search.top_k(
            queries, self.rows, self.options.k, self.options.metric
        )

    def index(self) -> DataFrame:
        """Build a graph index of embeddings."""
        return approximate_search.build_index(self.rows)

    def nearest(self) -> DataFrame:
        """Find near embeddings for each query in a stored index."""
        queries = self.spark.read.parquet(self.options.queries)
        return approximate_search.nearest(
            queries, self.rows, self.options.k, self.options.beam
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m ledgersieve.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(method: Callable, **options: dict) -> None:
        name = method.__name__.replace("_", "-")
        purpose = method.__doc__
        sub = commands.add_parser(name, help=purpose, description=purpose)
        sub.set_defaults(run=method)
        sub.add_argument("input", help="Parquet file or folder")
        sub.add_argument("output", help="folder for the result; it must not exist yet")
        for option, settings in options.items():
            sub.add_argument(f"--{option.replace('_', '-')}", **settings)

    def needed(meaning: str, kind: Callable = str) -> dict:
        return {"required": True, "type": kind, "help": meaning}

    def preset(value: object, meaning: str) -> dict:
        return {
            "default": value,
            "type": type(value),
            "help": f"{meaning}; default: {value}",
        }

    command(Commands.extract)
    command(
        Commands.identify,
        labelled=needed("table of text and lang to learn from"),
        min_margin=preset(0.01, "share of bytes by which the best language must win"),
    )
    command(
        Commands.scan_licenses,
        templates={"help": "local folder of further licence texts, as IDENTIFIER.txt"},
        min_dice=preset(0.8, "least similarity of a match"),
    )
    command(
        Commands.drop_copies,
        max_distance=preset(2, "bits in which near copies may differ"),
    )
    command(
        Commands.cut_repeats, window=preset(13, "fewest words that count as a repeat")
    )
    command(
        Commands.find_runs,
        min_repeats=preset(4, "periods that a run must last"),
        min_words=preset(6, "words that it must have"),
    )
    command(
        Commands.format_chats,
        template={"choices": TEMPLATES, **preset("headings", "layout")},
    )
    command(
        Commands.mix,
        weights=needed('JSON such as {"books": 3, "web": 1}', json.loads),
        budget=preset(1.0, "size of the mix, as a multiple of all words"),
        max_passes=preset(3, "how often a document may be taken"),
    )
    for method in (Commands.encode, Commands.decode):
        command(method, tokenizer=needed("JSON file of a byte-level BPE tokenizer"))
    command(Commands.count_tokens, tokenizer=needed("SentencePiece model file"))
    side = needed("byte-level .json file or SentencePiece model", Vocabulary.at)
    for method in (Commands.align, Commands.pair_tokens):
        command(method, a=side, b=side)
    search = {
        "queries": needed("table of vec_id and embedding"),
        "k": preset(10, "how many"),
    }
    command(Commands.top_k, **search, metric=preset("inner_product", "or euclidean"))
    command(Commands.index)
    command(
        Commands.nearest, **search, beam=preset(256, "near nodes that a walk keeps")
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    spark = SparkSession.builder.appName("ledgersieve").getOrCreate()
    options.run(Commands(spark, options)).write.parquet(options.output)
