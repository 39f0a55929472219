"""Streaming jobs that update result tables from the live feed, exactly once across restarts.

No job sets a watermark. POS terminals resend lines weeks later and late data must still be counted,
so evicting old state would change the results. State therefore grows throughout the open period and
is stored in RocksDB; start a new warehouse once a period is closed and exported.
"""
