"""Detect and redact PII with regex patterns and a skip-chain conditional random field (CRF).

Patterns detect formats that can be validated: email and IP addresses, card numbers and
international phone numbers. The CRF (Sutton and McCallum, 2004) adds names, secrets and loosely
formatted phone and card numbers. Besides adjacent tokens, it links repeated and similar tokens
anywhere in a document, so the label of one mention with a clear context cue, such as "Dear Ms. X",
propagates to distant mentions that have none.
"""

from tallymark.llm.pii.examples import bootstrap_examples
from tallymark.llm.pii.model import PiiModel, fit, redact
from tallymark.llm.pii.patterns import PATTERN_KINDS

__all__ = ["PATTERN_KINDS", "PiiModel", "bootstrap_examples", "fit", "redact"]
