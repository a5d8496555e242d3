"""Release of unused memory to the OS. Spark reuses Python workers, which otherwise retain memory freed by a task."""

import ctypes
import inspect
import sys
from collections.abc import Callable
from functools import wraps

import pyarrow as pa


def returning_memory(function: Callable) -> Callable:
    """Decorate a task function or generator to release unused memory to the OS each time it completes."""

    def generator_wrapper(*args):
        yield from function(*args)
        _trim_heap()

    def function_wrapper(*args):
        result = function(*args)
        _trim_heap()
        return result

    wrapper = wraps(function)(
        generator_wrapper if inspect.isgeneratorfunction(function) else function_wrapper
    )
    # Spark inspects the signature to decide how to call the function.
    wrapper.__signature__ = inspect.signature(function)
    return wrapper


def _trim_heap() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
