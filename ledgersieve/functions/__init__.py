"""Row-level logic, written as Spark SQL expressions so that it runs in whole-stage codegen."""
