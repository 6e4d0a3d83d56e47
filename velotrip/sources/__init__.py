"""Where rentals come from and go to: Parquet tables, trip export files
(CSV) and the date-partitioned columnar store."""
