"""A made-up search cluster that keeps its state in a folder, where tasks and tests both see it."""

import json
from pathlib import Path
from uuid import uuid4

from slotcast.sinks.search import SearchCluster


class FakeCluster(SearchCluster):
    """``url`` is the folder. A file named after a fault makes the cluster show that fault."""

    def documents(self, index: str) -> dict[str, dict]:
        files = Path(self.url, index).glob("*.json")
        return {
            key: value
            for file in files
            for key, value in json.loads(file.read_text()).items()
        }

    def aliases(self) -> dict[str, list[str]]:
        file = Path(self.url, "aliases")
        return json.loads(file.read_text()) if file.exists() else {}

    def exchange(self, method, path, body):
        status, answer = 200, {}
        match method, path.split("/")[1:]:
            case "POST", ["_bulk"]:
                answer = self._bulk(body)
            case "POST", ["_aliases"]:
                self._change_aliases(json.loads(body)["actions"])
            case "GET", ["_alias", alias]:
                answer = dict.fromkeys(self.aliases().get(alias, []), {})
                status = 200 if answer else 404
            case "GET", [index, "_count"]:
                answer = {
                    "count": len(self.documents(index)) - self._shows("loses_one")
                }
            case "GET", [index]:
                status = 200 if Path(self.url, index).exists() else 404
            case "PUT", [index]:
                Path(self.url, index).mkdir()
        return status, json.dumps(answer).encode()

    def _shows(self, fault: str) -> bool:
        return Path(self.url, fault).exists()

    def _shows_once(self, fault: str) -> bool:
        try:
            Path(self.url, fault).unlink()
        except FileNotFoundError:
            return False
        return True

    def _change_aliases(self, actions: list[dict]) -> None:
        aliases = self.aliases()
        for action in actions:
            ((verb, link),) = action.items()
            holders = aliases.setdefault(link["alias"], [])
            (holders.append if verb == "add" else holders.remove)(link["index"])
        Path(self.url, "aliases").write_text(json.dumps(aliases))

    def _bulk(self, body: bytes) -> dict:
        *lines, rest = body.split(b"\n")
        assert rest == b"" and (len(body) <= self.request_bytes or len(lines) == 2)
        actions = [json.loads(line)["index"] for line in lines[::2]]
        outcomes = [{**action, "status": 201} for action in actions]
        if self._shows_once("busy"):
            outcomes[0].update(status=429, error="queue is full")
        if self._shows("refuses"):
            outcomes[0].update(status=400, error="mapping conflict")
        stored = {
            outcome["_id"]: json.loads(line)
            for outcome, line in zip(outcomes, lines[1::2], strict=True)
            if "error" not in outcome
        }
        Path(self.url, actions[0]["_index"], f"{uuid4()}.json").write_text(
            json.dumps(stored)
        )
        if self._shows_once("drops_answer"):
            raise ConnectionResetError
        return {"items": [{"index": outcome} for outcome in outcomes]}
