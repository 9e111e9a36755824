"""Client for calling a language model from Spark tasks."""

from __future__ import annotations

import json
import os
import re
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from http.client import HTTPException

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Takes a prompt and returns the service's raw response body, or None if there was no response.
Model = Callable[[str], "str | None"]

URL_SETTING = "spark.orderlake.model.url"
NAME_SETTING = "spark.orderlake.model.name"
MAX_TOKENS_SETTING = "spark.orderlake.model.maxTokens"
KEY_VARIABLE = "ORDERLAKE_MODEL_KEY"

# Matches a response truncated at the token limit. It cannot match inside the reply text, where quotes are escaped.
TRUNCATED_RESPONSE_PATTERN = r'"finish_reason"\s*:\s*"length"'

_RETRYABLE_STATUS_CODES = {408, 429, 500, 502, 503, 504}

# This module runs in Python workers. Pickle it by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ChatClient:
    """Client for a chat-completions endpoint. Each executor reads the API key from `ORDERLAKE_MODEL_KEY`."""

    url: str
    model: str
    temperature: float = 0.1
    max_tokens: int = 200
    timeout_seconds: float = 30
    attempts: int = 4
    first_pause_seconds: float = 1

    @classmethod
    def of_session(cls, spark: SparkSession) -> ChatClient | None:
        """Create a client from the session config, or return None if no endpoint is configured."""
        url = spark.conf.get(URL_SETTING, None)
        max_tokens = int(spark.conf.get(MAX_TOKENS_SETTING, str(cls.max_tokens)))
        return (
            cls(url, spark.conf.get(NAME_SETTING), max_tokens=max_tokens)
            if url
            else None
        )

    def __call__(self, prompt: str) -> str | None:
        """Send one prompt. If the reply is truncated at `max_tokens`, retry without a token limit."""
        body = self._send(prompt, self.max_tokens)
        return (
            self._send(prompt, None)
            if re.search(TRUNCATED_RESPONSE_PATTERN, body or "")
            else body
        )

    def _send(self, prompt: str, max_tokens: int | None) -> str | None:
        """Send a request, retrying transient failures with exponential backoff. HTTP error bodies are returned too."""
        body = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                with urllib.request.urlopen(
                    self._request(prompt, max_tokens), timeout=self.timeout_seconds
                ) as response:
                    return response.read().decode(errors="replace")
            except urllib.error.HTTPError as error:
                body = error.read().decode(errors="replace")
                if error.code not in _RETRYABLE_STATUS_CODES:
                    break
            except (OSError, HTTPException):
                continue
        return body

    def _request(self, prompt: str, max_tokens: int | None) -> urllib.request.Request:
        payload = {
            "model": self.model,
            "messages": [{"role": "user", "content": prompt}],
            "temperature": self.temperature,
            **({"max_tokens": max_tokens} if max_tokens else {}),
        }
        request = urllib.request.Request(
            self.url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(KEY_VARIABLE):
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        return request


def call_model(prompt: Column, model: Model) -> Column:
    """Call the model on each prompt and return the raw response body."""

    def call_batch(prompts: pd.Series) -> pd.Series:
        return prompts.map(model)

    return F.pandas_udf(call_batch, "string").asNondeterministic()(prompt)
