"""Text rules as Spark SQL expressions: numbers, months, codes and names."""
