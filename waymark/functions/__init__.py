"""Column expressions and SQL predicates shared by the operators. All of them run in the JVM."""
