"""Operations for preparing language-model training text: deduplication, filtering, tokenizing, packing."""
