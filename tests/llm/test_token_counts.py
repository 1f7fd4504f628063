"""Token counts against the tokenizer library's own unigram model."""

import os

from tokenizers import Tokenizer, models, pre_tokenizers

from starmart.llm import token_counts

ODD = ["", " ", "a  b\n☃\n x", "▁", "日本語 テキスト 👩‍👩‍👧 zz", " lead", "trail ", "x" * 5000]


def test_counts_match_the_library(spark):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = token_counts.read_vocabulary(model_file)
    vocabulary = [("<unk>", 0.0), *((f"<0x{b:02X}>", 0.0) for b in range(256)), *pieces]
    library = Tokenizer(models.Unigram(vocabulary, 0, True))
    library.pre_tokenizer = pre_tokenizers.Metaspace("▁", "always", True)
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet").select("text")
    texts = [r.text for r in docs.collect()] + ODD
    table = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(table, model_file).collect()}
    assert got.pop(None) == 0
    assert got == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_ties_go_to_the_piece_that_starts_first():
    counter = token_counts.WordCounter([("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁ab", -3.0)])
    assert counter.count("ab") == 1
    assert token_counts.WordCounter([]).count("é") == 5  # three bytes for the start sign, two for the letter
