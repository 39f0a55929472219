"""CLI for the corpus operators. Each command reads Parquet and writes to a new directory."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyard.llm.decontamination import drop_contaminated
from tallyard.llm.jaccard_join import drop_near_duplicates
from tallyard.llm.kernels.window_classifier import WindowClassifier
from tallyard.llm.mixing import plan_mix, compute_corpus_stats
from tallyard.llm.model_files import Model, load_model, save_model
from tallyard.llm.neighbours import find_nearest_neighbours
from tallyard.llm.personal_data import Tagger, fit_tagger, mask_personal_data
from tallyard.llm.quality import RuleEnsemble, fit_quality_rules, score_quality
from tallyard.llm.sharding import write_shards
from tallyard.llm.substring_dedup import remove_repeats
from tallyard.llm.token_files import write_token_files
from tallyard.llm.toxicity import (
    find_toxic_passages,
    fit_toxicity_model,
    score_toxicity,
)
from tallyard.session import build_session

_CONVERSIONS = {"int": int, "float": float}


def cut_repeats(documents: DataFrame, output: str, window: int = 50) -> None:
    """Remove word sequences that are duplicated elsewhere in the corpus."""
    remove_repeats(documents, window).write.parquet(output)


def deduplicate(
    documents: DataFrame, output: str, n: int = 5, threshold: float = 0.8
) -> None:
    """Keep one document from each cluster of near-duplicates."""
    drop_near_duplicates(documents, n, threshold).write.parquet(output)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    output: str,
    window: int = 13,
    fields: str = "text",
) -> None:
    """Drop documents that overlap with any benchmark column in --fields (comma-separated)."""
    clean_df = drop_contaminated(
        documents, benchmark, window=window, fields=fields.split(",")
    )
    clean_df.write.parquet(output)


def mask(
    documents: DataFrame, labelled_spans: DataFrame, output: str, save_as: str = ""
) -> None:
    """Train the PII tagger and replace personal data with its entity type."""
    _run_model(documents, fit_tagger(labelled_spans), output, save_as)


def quality(
    documents: DataFrame,
    labels: DataFrame,
    output: str,
    label: str = "quality",
    save_as: str = "",
) -> None:
    """Fit and print quality rules, and add a quality_score to each document."""
    model = fit_quality_rules(
        documents, labels.select("doc_id", labels[label].alias("label"))
    )
    print(model)
    _run_model(documents, model, output, save_as)


def toxicity(
    documents: DataFrame,
    labels: DataFrame,
    output: str,
    label: str = "toxic",
    save_as: str = "",
) -> None:
    """Train the toxicity classifier and add a toxicity_score to each document."""
    model = fit_toxicity_model(
        documents, labels.select("doc_id", labels[label].alias("label"))
    )
    _run_model(documents, model, output, save_as)


def apply(documents: DataFrame, model_file: str, output: str) -> None:
    """Mask or score documents using a model saved by mask, quality or toxicity with --save-as."""
    _run_model(documents, load_model(documents.sparkSession, model_file), output)


def toxic_passages(
    documents: DataFrame, model_file: str, output: str, threshold: float = 0.7
) -> None:
    """Write the documents flagged by a saved toxicity classifier, with their toxic spans."""
    model = load_model(documents.sparkSession, model_file)
    if not isinstance(model, WindowClassifier):
        raise ValueError(f"{model_file} holds no toxicity network.")
    find_toxic_passages(documents, model, threshold).filter(
        "size(spans) > 0"
    ).write.parquet(output)


def mix(
    documents: DataFrame, weights: str, output: str, max_epochs: int = 3, seed: int = 0
) -> None:
    """Sample sources by weight (e.g. 'web=5,books=2') and write one shuffled file per shard."""
    pairs = (entry.rpartition("=") for entry in weights.split(","))
    source_weights = {source: float(weight) for source, _, weight in pairs}
    plan = plan_mix(
        compute_corpus_stats(documents),
        source_weights,
        max_epochs=max_epochs,
        seed=seed,
    )
    plan.sample(documents).select("document.*").write.parquet(output)


def shard(records: DataFrame, shards: int, output: str, key: str = "doc_id") -> None:
    """Shard records by key, so that few records move when the shard count changes."""
    write_shards(records, output, key, shards)


def tokenize(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    output: str,
    wordwise: bool = False,
) -> None:
    """Write token files. --wordwise is faster but requires a tokenizer that discards whitespace."""
    write_token_files(documents, output, tokenizer_file, end_id, wordwise)


def neighbours(
    vectors: DataFrame, queries: DataFrame, output: str, k: int = 10
) -> None:
    """Find the k nearest neighbours of each query vector."""
    find_nearest_neighbours(vectors, queries, k).write.parquet(output)


_FILTERS = cut_repeats, deduplicate, decontaminate, mask, quality, toxicity
_COMMANDS = *_FILTERS, apply, toxic_passages, mix, shard, tokenize, neighbours


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Arguments mirror its function signature, with Parquet paths for DataFrames."""
    parser = ArgumentParser(prog="tallyard.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func in _COMMANDS:
        subparser = subparsers.add_parser(
            func.__name__, help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for parameter in inspect.signature(func).parameters.values():
            _add_argument(subparser, parameter)

    options = vars(parser.parse_args(argv))
    func, read_parquet = options.pop("run"), build_session().read.parquet
    df_params = [name for name in options if func.__annotations__[name] == "DataFrame"]
    func(**options | {name: read_parquet(options[name]) for name in df_params})


def _run_model(
    documents: DataFrame, model: Model, output: str, save_as: str = ""
) -> None:
    if save_as:
        save_model(documents.sparkSession, model, save_as)
    match model:
        case Tagger():
            result_df = mask_personal_data(documents, model)
        case RuleEnsemble():
            result_df = score_quality(documents, model, "quality_score")
        case WindowClassifier():
            result_df = score_toxicity(documents, model, "toxicity_score")
    result_df.write.parquet(output)


def _add_argument(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = _CONVERSIONS.get(parameter.annotation)
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    elif parameter.default is False:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help="%(default)s"
        )
