"""Run one corpus operator as a job, from a Parquet table to a new folder.

Commands that filter or rewrite documents keep all columns, so one's output is another's input.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from emberline import files
from emberline.llm import (
    decontamination,
    likelihood,
    line_templates,
    near_duplicates,
    packing,
    personal_data,
    simhash,
    token_files,
    toxicity,
    url_rules,
)
from emberline.llm.tables import materialize_parquet, select_texts
from emberline.runtime import get_session


def drop_toxic(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop the documents whose nearest labelled examples call them toxic."""
    read = docs.sparkSession.read.parquet
    model = toxicity.fit_toxicity(read(args.examples or args.input), read(args.labels))
    return toxicity.drop_toxic(docs, model, args.threshold)


def drop_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(
        docs, args.min_documents, args.keep_first
    )


def drop_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each class of exact and near copies."""
    spec = near_duplicates.NearSpec(similarity=args.similarity)
    return near_duplicates.drop_near_duplicates(docs, spec)


def decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop the documents that hold benchmark text, or cut that text out of them."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    if args.spans:
        return decontamination.remove_contaminated_spans(docs, benchmark, args.window)
    return decontamination.drop_contaminated(docs, benchmark, args.window)


def redact(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return personal_data.redact_personal_data(
        docs, personal_data.Bootstrap(hops=args.hops)
    )


def fingerprint(docs: DataFrame, args: Namespace) -> DataFrame:
    """Give each document its SimHash, and count the others within a Hamming radius."""
    prints = materialize_parquet(
        simhash.fingerprints(select_texts(docs)), "fingerprints"
    )
    return simhash.with_near_documents(prints, args.radius, args.blocks)


def score(docs: DataFrame, args: Namespace) -> DataFrame:
    """Give each document its log10 probability under a subword model of some corpus."""
    corpus = docs.sparkSession.read.parquet(args.corpus or args.input)
    return likelihood.score_likelihood(
        docs, likelihood.fit_language_model(corpus, args.vocabulary)
    )


def judge_urls(pages: DataFrame, args: Namespace) -> DataFrame:
    """Allow or block each page by a list of rules, or else by mined ones."""
    read = pages.sparkSession.read.parquet
    mined = url_rules.mine_rules(read(args.reviewed)) if args.reviewed else None
    return url_rules.classify_urls(pages, read(args.rules), mined)


def pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Encode the documents and pack them into sequences."""
    pieces = packing.split_into_pieces(
        docs, args.tokenizer, args.end_id, args.capacity, args.id_bytes
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces, args.capacity))


def write_tokens(docs: DataFrame, args: Namespace) -> None:
    """Encode the documents into binary shards with random access."""
    token_files.write_token_files(docs, args.output, args.tokenizer, args.end_id)


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(prog="emberline.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, columns: str = "doc_id and text") -> Callable:
        name = run.__name__.replace("_", "-")
        own = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        own.set_defaults(run=run)
        own.add_argument("--input", required=True, help=f"table of {columns}")
        own.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        return own.add_argument

    option = command(drop_toxic)
    option("--labels", required=True, help="table of doc_id and toxic, 0 or 1")
    option("--examples", help="table with the labelled documents; by default the input")
    option("--threshold", type=float, default=toxicity.THRESHOLD)

    option = command(drop_lines)
    option("--min-documents", type=int, default=line_templates.MIN_DOCUMENTS)
    option(
        "--keep-first",
        action="store_true",
        help="keep each template in its first document",
    )

    command(drop_copies)(
        "--similarity", type=float, default=near_duplicates.NearSpec.similarity
    )

    option = command(decontaminate)
    option("--benchmark", required=True, help="table of item_id and text")
    option(
        "--window",
        type=int,
        default=decontamination.WINDOW_WORDS,
        help="words in a window",
    )
    option(
        "--spans", action="store_true", help="cut the hit words and keep the documents"
    )

    command(redact)("--hops", type=int, default=personal_data.Bootstrap.hops)

    option = command(fingerprint)
    option("--radius", type=int, default=simhash.RADIUS)
    option(
        "--blocks", type=int, default=simhash.N_BLOCKS, help="must exceed the radius"
    )

    option = command(score)
    option("--vocabulary", required=True, help="a SentencePiece model file")
    option(
        "--corpus", help="table of the documents to learn from; by default the input"
    )

    option = command(judge_urls, "page_id and url")
    option("--rules", required=True, help="table of host, path and verdict")
    option(
        "--reviewed",
        help="table of url and verdict to mine; by default the list's verdicts",
    )

    packs = command(pack)
    writes = command(write_tokens)
    packs("--capacity", type=int, default=packing.CAPACITY)
    packs("--id-bytes", type=int, choices=[2, 4], default=4)
    for option in (packs, writes):
        option(
            "--tokenizer", required=True, help="a JSON file of the tokenizers library"
        )
        option(
            "--end-id", type=int, required=True, help="the id that ends each document"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that ``argv``, by default the process's arguments, names."""
    args = build_parser().parse_args(argv)
    run(SparkSession.getActiveSession() or get_session(), args)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command. An output that exists is refused before any work is done."""
    if files.exists(spark, args.output):
        raise FileExistsError(f"{args.output} exists already.")
    result = args.run(spark.read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)
