"""Operators that prepare a text corpus for training language models. The rest of the library doesn't use them."""
