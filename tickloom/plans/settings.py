"""Parameters shared by the predefined queries."""

EXCHANGE = "NORTHPIER"
SYMBOL = "BTC-USD"
WATCH_LIST = ("BTC-USD", "ETH-USD", "AVAX-USD", "SOL-USD")
# Cutover timestamp between the stored history and the live topics.
AS_OF = "2024-02-29 12:00:00"
