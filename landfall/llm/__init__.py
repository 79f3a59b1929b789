"""Operations for preparing text corpora: language, duplicates, quality, mixing, tokens and privacy."""
