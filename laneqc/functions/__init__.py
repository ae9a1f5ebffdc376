"""Column expressions: sequences (reverse complement, labels, Hamming distance) and number formats."""
