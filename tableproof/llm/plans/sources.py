"""Pipelines for building training text from web pages and conversations."""

from pyspark.sql import DataFrame, SparkSession

from tableproof.functions.expressions import alias_columns
from tableproof.llm.chat import add_token_masks, render_chats_per_speaker
from tableproof.llm.html.extraction import extract_main_text
from tableproof.llm.html.weights import label_by_markup, learn_weights
from tableproof.llm.plans.tokens import TOKENIZER_FILE
from tableproof.llm.tokens.tokenizer import BatchTokenizer, resolve_vocabulary_path
from tableproof.sources.folder import read_table


def extract_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with a single `<article>`."""
    pages = read_table(spark, sf_dir, "pages")
    extracted = extract_main_text(pages, learn_weights(label_by_markup(pages)))
    return extracted.select(
        "page_id", "url", "text", *alias_columns(n_chars="bigint(length(text))")
    )


def format_chats_for_each_speaker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each conversation as ChatML once per participant, with its tokens and loss mask."""
    examples = render_chats_per_speaker(read_table(spark, sf_dir, "conversations"))
    return add_token_masks(
        examples, BatchTokenizer.from_file(resolve_vocabulary_path(TOKENIZER_FILE))
    )
