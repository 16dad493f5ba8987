"""Default parameters of the scheduled jobs."""

import datetime as dt

# Reference time of snapshot jobs (premium flags, quotes, plan counts).
AS_OF = dt.datetime(2024, 7, 1, 0, 0, 0)
# Default range of the revenue chart, both ends inclusive.
REVENUE_START = "2023-01-01"
REVENUE_END = "2024-12-31"
# Page shown by the administrators' order list when none is asked for.
ORDER_PAGE = 3
TOP_K = 5
# Default catalog search: title text, year, required tags, premium flag.
SEARCH_NAME = "tình"
SEARCH_YEAR = None
SEARCH_TAGS = ("Drama",)
SEARCH_PREMIUM = None

# Gateway merchant settings of the sandbox account the payment tables were signed with.
GATEWAY_KEY = "Q3VJ8ZK2M7XW5RT9LB4NC6PD1HF0GYSA"
GATEWAY_TMN_CODE = "DEMOTMN1"
GATEWAY_PAY_URL = "https://sandbox.pay.example/paymentv2/vpcpay.html"
GATEWAY_RETURN_URL = "https://watch.example.com/invoice/vnpay"
