"""Operations on training text for language models: filtering, deduplication, tokenising and packing."""
