"""DataFrame-to-DataFrame building blocks: lines, pairing, paired tests, FDR, GLM."""
