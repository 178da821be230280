"""Inputs: landed topic tables and streams, archived log files, the province
list and the saved read-position ledger."""

from chargeflow.sources.landed import read_table, landed_topic_stream, kafka_topic_stream
from chargeflow.sources.provinces import province_dimension
from chargeflow.sources.ledger import load_saved_offsets

__all__ = ["read_table", "landed_topic_stream", "kafka_topic_stream", "province_dimension",
           "load_saved_offsets"]
