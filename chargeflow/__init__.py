"""chargeflow: Spark-native statistics for mobile top-up (recharge) and payment event logs.

The package decodes JSON messages landed from the recharge and payment topics,
validates and types them, labels provinces and computes the service's order,
amount, processing-time and success metrics, in batch or as Structured
Streaming jobs with checkpointed, replay-safe sinks.

Layout:
  functions/  column expressions (text decoding, JSON fields, amounts, times)
  sources/    landed topic tables, log files, the province list, offset ledgers
  operators/  decode, validate, deduplicate and enrich events
  plans/      the metrics and reports as DataFrame plans
  streaming/  streaming jobs and their sinks
"""

__version__ = "0.1.0"
