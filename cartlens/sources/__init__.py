"""Readers and writers: typed basket tables, rule/model/metric/report stores."""
