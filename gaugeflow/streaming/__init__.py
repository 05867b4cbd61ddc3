"""Structured Streaming: continuous ingest, running reject counts, store merge."""
from gaugeflow.streaming.silences import silent_device_alarms_job, start_silence_alarms

__all__ = [ "silent_device_alarms_job", "start_silence_alarms",
           
           
           ]
