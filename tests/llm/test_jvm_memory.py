from types import SimpleNamespace

from skyledger.llm import jvm_memory


def test_trim_native_heap_returns_jvm_report(spark):
    assert jvm_memory.trim_native_heap(spark)


def test_release_cooldown_is_twenty_times_release_duration(spark, monkeypatch):
    clock = SimpleNamespace(now=0, monotonic=lambda: clock.now)
    release_times = []

    def fake_trim_native_heap(_):
        release_times.append(clock.now)
        clock.now += 1

    monkeypatch.setattr(jvm_memory, "time", clock)
    monkeypatch.setattr(jvm_memory, "trim_native_heap", fake_trim_native_heap)
    monkeypatch.setattr(jvm_memory, "_next_release", 0.0)
    for second in (0, 5, 19, 21, 30):
        clock.now = second
        jvm_memory.release_memory_if_due(spark)
    assert release_times == [0, 21]
