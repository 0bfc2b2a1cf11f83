"""Small hand-built inputs with known answers.

Everything here is made up for the tests. ``T`` is the reporting time.
"""

T = 1796083200


def _host(hostid, host, status, flags, templateids=None, name=None):
    return dict(hostid=hostid, host=host, name=name or host.title(), status=status, flags=flags,
                templateids=templateids)


def _iface(interfaceid, hostid, ip, dns=None, port="10050", type=1, main=1):
    return dict(interfaceid=interfaceid, hostid=hostid, ip=ip, dns=dns, port=port, type=type,
                main=main, useip=1)


def _item(itemid, hostid, name, value_type=0, units="%", status=0, flags=0, key=None):
    return dict(itemid=itemid, hostid=hostid, name=name, key_=key or f"key.{itemid}",
                value_type=value_type, units=units, status=status, flags=flags)


def _event(eventid, objectid, clock, source=0, object=0, value=1, severity=4, name="High CPU"):
    return dict(eventid=eventid, source=source, object=object, objectid=objectid, clock=clock,
                ns=0, value=value, acknowledged=0, severity=severity, name=name)


def _problem(eventid, objectid, clock, severity, r_eventid=None, r_clock=None, source=0,
             object=0, name="Problem"):
    return dict(eventid=eventid, source=source, object=object, objectid=objectid, clock=clock,
                ns=0, r_eventid=r_eventid, r_clock=r_clock, severity=severity, acknowledged=0,
                name=name)


INVENTORY = {
    "hosts": [
        _host(1, "web", 0, 0, [9]),
        _host(2, "db", 1, 0, []),
        _host(3, "noip", 0, 0, [9, 9]),
        _host(4, "disc", 0, 4),
        _host(5, "off", 1, 0),
        _host(9, "tmpl", 3, 0, [10]),
        _host(10, "base", 3, 0, [9, 404]),
    ],
    "interface": [
        _iface(11, 1, "10.0.0.1"),
        _iface(12, 1, "10.0.0.2", dns="web.local", port=None),
        _iface(21, 2, "10.0.0.3", port="161", type=2),
        _iface(31, 3, ""),
        _iface(41, 4, "10.0.0.4"),
        _iface(51, 5, None, dns="off.local"),
        _iface(77, 99, "10.9.9.9"),
    ],
    "host_tag": [
        dict(hosttagid=1, hostid=1, tag="env", value="prod"),
        dict(hosttagid=2, hostid=1, tag="role", value=None),
        dict(hosttagid=3, hostid=2, tag="env", value="prod"),
        dict(hosttagid=4, hostid=3, tag="env", value="dev"),
        dict(hosttagid=5, hostid=4, tag="env", value="dev"),
        dict(hosttagid=6, hostid=5, tag="env", value="dev"),
        dict(hosttagid=7, hostid=1, tag="env", value="prod"),
        dict(hosttagid=8, hostid=1, tag="Env", value=" prod"),
        dict(hosttagid=9, hostid=9, tag="env", value="tmpl"),
        dict(hosttagid=10, hostid=1, tag="env", value="stage"),
    ],
    "hstgrp": [
        dict(groupid=100, name="Linux", flags=0, type=0),
        dict(groupid=101, name="Empty", flags=0, type=0),
        dict(groupid=102, name="Discovered", flags=4, type=0),
    ],
    "hosts_groups": [
        dict(hostgroupid=1, hostid=1, groupid=100),
        dict(hostgroupid=2, hostid=2, groupid=100),
        dict(hostgroupid=3, hostid=3, groupid=100),
        dict(hostgroupid=4, hostid=1, groupid=102),
        dict(hostgroupid=5, hostid=1, groupid=100),
        dict(hostgroupid=6, hostid=77, groupid=100),
        dict(hostgroupid=7, hostid=1, groupid=555),
    ],
    "host_items": [
        _item(1001, 1, "CPU utilization"),
        _item(1002, 1, "Memory utilization"),
        _item(1003, 1, "CPU disabled", status=1),
        _item(1004, 1, "CPU discovered", flags=4),
        _item(1005, 1, "Disk / used", units=None),
        _item(1006, 1, "Running programs", value_type=3, units=None),
        _item(2001, 2, "Processor load", units=""),
        _item(9001, 9, "CPU template"),
    ],
    "triggers": [
        dict(triggerid=501, description="High CPU on {HOST.NAME}", priority=4, value=1, status=0,
             flags=0),
        dict(triggerid=502, description="Disabled", priority=2, value=0, status=1, flags=0),
    ],
    "trigger_functions": [
        dict(functionid=1, triggerid=501, itemid=1001, name="last", parameter=""),
        dict(functionid=2, triggerid=501, itemid=1002, name="avg", parameter="5m"),
        dict(functionid=3, triggerid=501, itemid=2001, name="last", parameter=""),
        dict(functionid=4, triggerid=502, itemid=1001, name="last", parameter=""),
    ],
    "event_log": [
        _event(1, 501, T - 100),
        _event(1, 501, T - 100),
        _event(2, 501, T - 604800),
        _event(3, 501, T - 50, source=3),
        _event(4, 999, T - 10, severity=2),
        _event(5, 1001, T - 5, object=4),
    ],
    "problem": [
        _problem(1, 501, T - 100, 5, name="High CPU"),
        _problem(7, 501, T - 200, 3, r_eventid=8, r_clock=T - 150, name="Old"),
        _problem(8, 501, T - 300, 3, source=3),
    ],
    "history": [
        dict(itemid=1001, clock=T - 300, value=10.0, ns=0),
        dict(itemid=1001, clock=T - 60, value=12.34565, ns=0),
        dict(itemid=2001, clock=T - 600, value=50.0, ns=0),
        dict(itemid=7777, clock=T - 20, value=1.0, ns=0),
    ],
    "history_uint": [
        dict(itemid=1006, clock=T - 30, value=18446744073709551615, ns=0),
        dict(itemid=7777, clock=T - 20, value=5, ns=0),
    ],
}


def _sample(itemid, clock, value, ns=0):
    return dict(itemid=itemid, clock=clock, value=float(value), ns=ns)


REPORTS = {
    "hosts": [_host(1, "web", 0, 0), _host(2, "db", 0, 0)],
    "interface": [_iface(11, 1, "10.0.0.1"), _iface(21, 2, "10.0.0.2")],
    "host_items": [
        _item(1, 1, "CPU a"), _item(2, 1, "CPU b"), _item(3, 1, "Memory"),
        _item(4, 1, "Disk /"), _item(5, 2, "CPU a"), _item(6, 2, "Disk /"),
        _item(7, 1, "Uptime", units="s"),
    ],
    "history": [
        _sample(1, T - 7200, 40), _sample(1, T - 3000, 80), _sample(1, T - 60, 90),
        _sample(1, T - 60, 90),
        _sample(2, T - 60, 70),
        _sample(3, T - 60, 81),
        _sample(4, T - 120, 70), _sample(4, T - 60, 85),
        _sample(5, T - 60, 20), _sample(5, T - 86400, 99),
        _sample(6, T - 90000, 86),
        _sample(7, T - 60, 1234),
    ],
}
