"""Column-expression helpers shared by the operators (JVM-side, codegen-friendly)."""
