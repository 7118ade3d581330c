import pyarrow as pa

from tests.llm import corpora
from wordprior.llm import word_table


def test_cached_words_are_computed_once_and_full_cache_stays_correct(monkeypatch):
    monkeypatch.setattr(word_table, "MAX_TABLE_BYTES", 2000)
    cache, cache_misses = word_table.WordCache(), []

    def to_uppercase(words):
        cache_misses.extend(words)
        return [word.upper() for word in words]

    for batch in range(20):
        texts = [
            ["common", "common"],
            [],
            corpora.generate_text(batch, 50, n_distinct=400).split(),
        ]
        replaced = cache.replace(pa.array(texts), to_uppercase).to_binary().to_pylist()
        assert replaced == ["".join(words).upper().encode() for words in texts]
    assert cache_misses.count("common") == 1 and len(cache_misses) > len(
        set(cache_misses)
    )
