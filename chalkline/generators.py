"""Text generators that turn a tutoring prompt into a hint. They run inside Spark tasks."""

from __future__ import annotations

import json
import os
import pkgutil
import re
import sys
import time
import urllib.error
import urllib.request
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import SparkSession

GENERATOR_SETTING = "spark.chalkline.hints.generator"
ENDPOINT_SETTING = "spark.chalkline.hints.endpoint"
MODEL_SETTING = "spark.chalkline.hints.model"

# Pickle these classes by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TextGenerator(Protocol):
    """A named, picklable callable. An exception raised by a call affects only that prompt."""

    name: str

    def __call__(self, system_prompt: str, prompt: str) -> str:
        """Generate a reply to a single prompt."""


class OfflineCoach:
    """An offline stub generator for dry runs.

    Echoes the prompt's hint level and misconception, and raises ``TimeoutError`` at or above a given level,
    so a run exercises both generated replies and the fallback.
    """

    name = "offline-coach"

    def __init__(self, fails_from_level: int = 5):
        self.fails_from_level = fails_from_level

    def __call__(self, system_prompt: str, prompt: str) -> str:
        # Use the last match: the real fields follow the student's answer, which may contain lines that spoof them.
        level = int(re.findall(r"^Hint level: (\d+)$", prompt, re.MULTILINE)[-1])
        misconception = re.findall(
            r"^Suspected misconception: (\S+)$", prompt, re.MULTILINE
        )[-1]
        if level >= self.fails_from_level:
            raise TimeoutError(f"No reply at hint level {level}")
        return f" Hint {level}: {misconception} "


class HostedModel:
    """A client for a model served by a chat-completions HTTP endpoint.

    The API key is read from an environment variable on the executor, so it is never serialized into a task or plan.
    """

    def __init__(
        self,
        endpoint: str,
        name: str,
        api_key_env_var: str = "CHALKLINE_API_KEY",
        temperature: float = 0.2,
        max_tokens: int = 220,
        timeout_seconds: float = 30.0,
        retry_waits: tuple[float, ...] = (1.0, 4.0),
    ):
        self.endpoint = endpoint
        self.name = name
        self.key_variable = api_key_env_var
        self.sampling = {"temperature": temperature, "max_tokens": max_tokens}
        self.timeout_seconds = timeout_seconds
        self.retry_waits = retry_waits

    def __call__(self, system_prompt: str, prompt: str) -> str:
        """Request a completion, retrying HTTP 429 and 5xx errors with the backoff delays in ``retry_waits``."""
        messages = [
            {"role": "system", "content": system_prompt},
            {"role": "user", "content": prompt},
        ]
        body = json.dumps(
            {"model": self.name, "messages": messages, **self.sampling}
        ).encode()
        for delay in self.retry_waits:
            try:
                return self._post(body)
            except urllib.error.HTTPError as error:
                if error.code != 429 and error.code < 500:
                    raise
                time.sleep(delay)
        return self._post(body)

    def _post(self, body: bytes) -> str:
        headers = {"Content-Type": "application/json"}
        if api_key := os.environ.get(self.key_variable):
            headers["Authorization"] = f"Bearer {api_key}"
        request = urllib.request.Request(self.endpoint, body, headers)
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def get_configured_generator(spark: SparkSession) -> TextGenerator | None:
    """Build the generator set in the Spark config by ``module:factory`` or endpoint, or return None if unset."""
    if factory := spark.conf.get(GENERATOR_SETTING, None):
        return pkgutil.resolve_name(factory)()
    endpoint = spark.conf.get(ENDPOINT_SETTING, None)
    return HostedModel(endpoint, spark.conf.get(MODEL_SETTING)) if endpoint else None
