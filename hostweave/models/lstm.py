"""An LSTM over a batch of concatenated variable-length sequences."""

from dataclasses import dataclass

import numpy as np

from hostweave.models.vectors import Tensors


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class Lstm:
    name: str
    in_width: int
    width: int

    def shapes(self) -> dict[str, tuple[int, ...]]:
        gates_width = 4 * self.width
        return {
            f"{self.name}.w_ih": (gates_width, self.in_width),
            f"{self.name}.w_hh": (gates_width, self.width),
            f"{self.name}.bias": (gates_width,),
        }

    def forward(
        self,
        tensors: Tensors,
        inputs: np.ndarray,
        lengths: np.ndarray,
        state: np.ndarray | None = None,
        tape: list | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the output at every step and each sequence's final hidden and cell states, concatenated.

        The initial ``state`` defaults to zeros. If given, ``tape`` records the activations needed by ``backward``.
        """
        w_ih, w_hh, bias = (tensors[name] for name in self.shapes())
        projected = inputs @ w_ih.T + bias
        offsets = np.cumsum(lengths) - lengths
        state = (
            np.zeros((len(lengths), 2 * self.width), inputs.dtype)
            if state is None
            else state.copy()
        )
        hidden = state[:, : self.width]
        cell = state[:, self.width :]
        outputs = np.empty((len(inputs), self.width), inputs.dtype)
        active = np.arange(len(lengths))
        for step in range(lengths.max(initial=0)):
            active = active[lengths[active] > step]
            rows = offsets[active] + step
            prev_hidden = hidden[active]
            prev_cell = cell[active]
            gates = (
                (projected[rows] + prev_hidden @ w_hh.T)
                .reshape(-1, 4, self.width)
                .swapaxes(0, 1)
            )
            (in_gate, forget_gate, out_gate), candidate = sigmoid(
                gates[[0, 1, 3]]
            ), np.tanh(gates[2])
            cell[active] = new_cell = forget_gate * prev_cell + in_gate * candidate
            tanh_c = np.tanh(new_cell)
            outputs[rows] = hidden[active] = out_gate * tanh_c
            if tape is not None:
                tape.append(
                    (
                        active,
                        rows,
                        prev_hidden,
                        prev_cell,
                        in_gate,
                        forget_gate,
                        candidate,
                        out_gate,
                        tanh_c,
                    )
                )
        return outputs, state

    def backward(
        self,
        tensors: Tensors,
        inputs: np.ndarray,
        tape: list,
        d_outputs: np.ndarray,
        d_state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
        """Backpropagate output and final-state gradients to the inputs, initial states and parameters."""
        w_ih, w_hh, _ = (tensors[name] for name in self.shapes())
        d_gates = np.empty((len(inputs), 4 * self.width), inputs.dtype)
        all_prev_hidden = np.empty_like(d_outputs)
        d_state = d_state.copy()
        d_hidden_next, d_cell_next = np.hsplit(d_state, 2)
        for (
            active,
            rows,
            prev_hidden,
            prev_cell,
            in_gate,
            forget_gate,
            candidate,
            out_gate,
            tanh_c,
        ) in reversed(tape):
            d_hidden = d_outputs[rows] + d_hidden_next[active]
            d_cell = d_cell_next[active] + d_hidden * out_gate * (1 - tanh_c**2)
            d_gates[rows] = d_step_gates = np.hstack(
                [
                    d_cell * candidate * in_gate * (1 - in_gate),
                    d_cell * prev_cell * forget_gate * (1 - forget_gate),
                    d_cell * in_gate * (1 - candidate**2),
                    d_hidden * tanh_c * out_gate * (1 - out_gate),
                ]
            )
            d_hidden_next[active], d_cell_next[active] = (
                d_step_gates @ w_hh,
                d_cell * forget_gate,
            )
            all_prev_hidden[rows] = prev_hidden
        gradients = (
            d_gates.T @ inputs,
            d_gates.T @ all_prev_hidden,
            d_gates.sum(axis=0),
        )
        return d_gates @ w_ih, d_state, dict(zip(self.shapes(), gradients))
