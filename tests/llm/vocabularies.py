"""Tokenizers under test and their tiktoken and Hugging Face reference implementations."""

from functools import cache

import tiktoken
from hypothesis import strategies as st
from tokenizers import Encoding, Tokenizer

from tableproof.llm.plans.tokens import RANKS_FILE, TOKENIZER_FILE
from tableproof.llm.tokens.merges import RankedVocabulary
from tableproof.llm.tokens.pieces import SPLIT_PATTERN
from tableproof.llm.tokens.tokenizer import BatchTokenizer, resolve_vocabulary_path

# This tokenizer normalises case and drops whitespace, so text chunks cannot be encoded independently.
NORMALISING_TOKENIZER_FILE = "word_bpe_49k.json"

# Boundary cases for the character classes in the split pattern.
EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\r\x1c\x85\u00a0\u2003\u3000'stlaZé漢1².,-🙂\u0301䀀", max_size=40
)


@cache
def vocabulary() -> RankedVocabulary:
    """Load the ranked BPE vocabulary under test."""
    return RankedVocabulary.from_file(resolve_vocabulary_path(RANKS_FILE))


@cache
def library_encoder(ranked: RankedVocabulary) -> tiktoken.Encoding:
    """Build a reference tiktoken encoder with the same merge ranks."""
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranked.ranks, special_tokens={}
    )


@cache
def batch_tokenizer(name: str = TOKENIZER_FILE) -> BatchTokenizer:
    """Load the tokenizer under test."""
    return BatchTokenizer.from_file(resolve_vocabulary_path(name))


def encode_reference(text: str | None, name: str = TOKENIZER_FILE) -> Encoding:
    """Encode the full text in a single call to the Hugging Face reference tokenizer."""
    return _load_reference_tokenizer(name).encode(text or "", add_special_tokens=False)


@cache
def _load_reference_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer
