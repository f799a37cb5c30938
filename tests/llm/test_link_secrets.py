"""Random keys beside and inside links."""

import pytest

from fleetlens.llm import secrets
from fleetlens.llm.vocabulary import byte_pair_encoding

# Made up for this test; it opens nothing.
KEY = "kJ8dh3LmQ9xZ27vbTnW4pR6sYc1GfE5u"


@pytest.mark.parametrize("text", [
    f'{{"url":"https://a.example/b","auth":"{KEY}"}}', f"postgres://user:{KEY}@db.example/main",
    f"see https://a.example/b?page=2&sig={KEY}&x=1", f'{{"auth":"{KEY}","url":"https://a.example/b"}}'])
def test_keys_near_links_are_found(text):
    start = text.index(KEY)
    assert secrets.find_secrets(text, byte_pair_encoding("byte_bpe_50k.tiktoken")) == [(start, 3, start + len(KEY))]


def test_paths_of_links_are_no_keys():
    assert secrets.find_secrets(f"https://a.example/{KEY}", byte_pair_encoding("byte_bpe_50k.tiktoken")) == []
