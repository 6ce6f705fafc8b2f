"""Column expressions shared by the operators; all run inside the JVM except
the keyword normaliser, which needs Unicode NFKC and case folding."""
