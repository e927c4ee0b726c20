"""Jobs that prepare text for language-model training, over a ``documents`` table."""
