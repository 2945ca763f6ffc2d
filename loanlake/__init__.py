"""loanlake: Spark jobs that integrate and analyse two agencies' loan-level mortgage feeds.

Packages: `functions` (text rules as Spark SQL), `sources` (landed lines,
archives, release ranges), `operators` (DataFrame -> DataFrame steps),
`sinks` (table writes), `plans` (runnable jobs) and `streaming`
(incremental and continuously maintained jobs).
"""
