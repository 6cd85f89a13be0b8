"""Column -> Column functions: text cleaning, tokenizing, hashing, stemming."""
