"""Operations on text corpora for language-model training data.

Every operator takes and returns DataFrames; ``furrow.llm.queries`` binds them
to the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables.
"""
